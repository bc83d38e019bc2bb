-- uses: item_window_counts, hot_items
SELECT window_end,
       repeat('=', 30) || chr(10) || '时间： ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No' || rank || ': 商品ID=' || item_id || '浏览量=' || view_count, chr(10) ORDER BY rank)
       || chr(10) || repeat('=', 30) || chr(10) AS report
FROM hot_items
GROUP BY window_end
