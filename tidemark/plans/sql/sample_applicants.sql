-- 1,000 applicants with the smallest seeded MD5, ranked.
WITH h AS (SELECT applicant_id, md5('42:' || applicant_id) AS h FROM applicants),
r AS (SELECT applicant_id, CAST(row_number() OVER (ORDER BY h, applicant_id) AS INTEGER) AS rank FROM h)
SELECT applicant_id, rank FROM r WHERE rank <= 1000
