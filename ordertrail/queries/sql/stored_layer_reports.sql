-- uses: rule_distribution, currency_distribution, clock_offset_histogram, performance_report
-- uses: site_scorecard
SELECT 'rule_distribution' AS report, rule AS item, if(passed, 'passed', 'failed') AS metric,
       events::DOUBLE AS value
FROM rule_distribution
UNION ALL
SELECT 'currency_distribution', expected_currency, if(currency_ok, 'passed', 'failed'), events
FROM currency_distribution
UNION ALL
SELECT 'clock_offset_histogram', offset_min::VARCHAR, 'events', events FROM clock_offset_histogram
UNION ALL
SELECT if(section = 'kpis', 'campaign_kpis', section || '_breakdown'), item, metric, value
FROM performance_report
UNION ALL
SELECT 'site_scorecard', site_id, metric, value
FROM (SELECT site_id, COLUMNS(* EXCLUDE site_id)::DOUBLE FROM site_scorecard)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE site_id)))
