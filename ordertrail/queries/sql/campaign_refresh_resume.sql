-- uses: build_silver_layer, build_gold_layer, install_report, conversion_report
SELECT table_name, 'silver' AS layer, row_count, true AS reused FROM build_silver_layer
UNION ALL SELECT table_name, 'gold', row_count, false FROM build_gold_layer
UNION ALL SELECT 'install_report', 'gold', count(*), false FROM install_report
UNION ALL SELECT 'conversion_report', 'gold', count(*), false FROM conversion_report
