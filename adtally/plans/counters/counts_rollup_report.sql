SELECT *, clicks / nullif(impressions, 0) AS click_rate, installs / nullif(clicks, 0) AS install_rate
FROM (
    SELECT
        (3 - grouping(pt) - grouping(provider) - grouping(ad_type))::INTEGER AS depth, pt, provider, ad_type,
        sum(coalesce(event100, 0))::BIGINT AS impressions, sum(coalesce(event101, 0))::BIGINT AS clicks,
        sum(coalesce(event802, 0))::BIGINT AS downloads, sum(coalesce(event803, 0))::BIGINT AS installs
    FROM prior_mid_counts
    WHERE target = 'data_cp_mid_count'
    GROUP BY ROLLUP (pt, provider, ad_type)
    HAVING count(*) > 0
)
