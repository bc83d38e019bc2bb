-- uses: hot_items, hot_items_stream, hot_urls, hot_urls_stream, login_fail_bursts, login_fail_bursts_stream, login_fail_pairs, login_fail_pairs_stream, order_pay_status, order_pay_status_stream
SELECT 'hot_items' AS monitor, (SELECT count(*) FROM hot_items_stream) AS live_rows, (SELECT count(*) FROM hot_items) AS full_rows,
       (SELECT count(*) FROM (FROM hot_items_stream EXCEPT ALL FROM hot_items)) AS wrong_rows,
       (SELECT count(*) FROM (FROM hot_items EXCEPT ALL FROM hot_items_stream)) AS missed_rows
UNION ALL
SELECT 'hot_urls' AS monitor, (SELECT count(*) FROM hot_urls_stream) AS live_rows, (SELECT count(*) FROM hot_urls) AS full_rows,
       (SELECT count(*) FROM (FROM hot_urls_stream EXCEPT ALL FROM hot_urls)) AS wrong_rows,
       (SELECT count(*) FROM (FROM hot_urls EXCEPT ALL FROM hot_urls_stream)) AS missed_rows
UNION ALL
SELECT 'login_fail_bursts' AS monitor, (SELECT count(*) FROM login_fail_bursts_stream) AS live_rows, (SELECT count(*) FROM login_fail_bursts) AS full_rows,
       (SELECT count(*) FROM (FROM login_fail_bursts_stream EXCEPT ALL FROM login_fail_bursts)) AS wrong_rows,
       (SELECT count(*) FROM (FROM login_fail_bursts EXCEPT ALL FROM login_fail_bursts_stream)) AS missed_rows
UNION ALL
SELECT 'login_fail_pairs' AS monitor, (SELECT count(*) FROM login_fail_pairs_stream) AS live_rows, (SELECT count(*) FROM login_fail_pairs) AS full_rows,
       (SELECT count(*) FROM (FROM login_fail_pairs_stream EXCEPT ALL FROM login_fail_pairs)) AS wrong_rows,
       (SELECT count(*) FROM (FROM login_fail_pairs EXCEPT ALL FROM login_fail_pairs_stream)) AS missed_rows
UNION ALL
SELECT 'order_pay_status' AS monitor, (SELECT count(*) FROM order_pay_status_stream) AS live_rows, (SELECT count(*) FROM order_pay_status) AS full_rows,
       (SELECT count(*) FROM (FROM order_pay_status_stream EXCEPT ALL FROM order_pay_status)) AS wrong_rows,
       (SELECT count(*) FROM (FROM order_pay_status EXCEPT ALL FROM order_pay_status_stream)) AS missed_rows
