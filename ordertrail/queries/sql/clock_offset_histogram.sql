-- uses: apply_rules
SELECT round(clock_offset_min)::BIGINT AS offset_min, count(*) AS events
FROM apply_rules GROUP BY ALL ORDER BY events DESC
