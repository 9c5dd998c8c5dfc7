-- Frequency and share of each raw application status.
WITH s AS (SELECT unnest(prospects).situacao_candidado AS s FROM prospects),
c AS (SELECT s AS situacao_candidado, count(*) AS n FROM s WHERE s IS NOT NULL GROUP BY 1)
SELECT situacao_candidado, n, n / sum(n) OVER () AS share FROM c
