-- uses: url_window_counts, hot_urls
SELECT window_end,
       repeat('=', 29) || chr(10) || '时间：' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No' || rank || ':URL=' || url || '流量=' || hit_count, chr(10) ORDER BY rank)
       || chr(10) || repeat('=', 29) || chr(10) AS report
FROM hot_urls
GROUP BY window_end
