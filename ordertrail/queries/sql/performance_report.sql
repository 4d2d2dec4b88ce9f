-- uses: campaign_kpis, platform_figures, category_breakdown, rejection_breakdown
SELECT 'kpis' AS section, 'all' AS item, metric, value FROM campaign_kpis
UNION ALL
SELECT 'platform', platform, metric, value FROM platform_figures
UNION ALL
SELECT 'category', conversion_category, unnest(['orders', 'orders_pct']),
       unnest([orders, orders_pct])
FROM category_breakdown
UNION ALL
SELECT 'rejection', reason, unnest(['orders', 'orders_pct']), unnest([orders, orders_pct])
FROM rejection_breakdown
