-- How widely the caller's `served_counts` are spread over the catalog.
WITH counts AS (
    SELECT times_served AS x, row_number() OVER (ORDER BY times_served) AS i, count(*) OVER () AS n FROM served_counts
)
SELECT if(count(*) = 0, 0, least(count(*) / (SELECT count(*) FROM item_catalog), 1)) AS catalog_coverage,
       coalesce(2 * sum(i * x) / (max(n) * sum(x)) - (max(n) + 1) / max(n), 0) AS catalog_gini,
       coalesce(sum(x) FILTER (i > n - 10) / sum(x), 0) AS top10_share
FROM counts
