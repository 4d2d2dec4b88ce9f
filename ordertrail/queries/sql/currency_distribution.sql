-- uses: apply_rules
SELECT expected_currency, currency_ok, count(*) AS events FROM apply_rules GROUP BY ALL
