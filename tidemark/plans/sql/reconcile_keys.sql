-- Referenced but not loaded ids ('missing') and loaded but unreferenced ids ('extra').
WITH ra AS (SELECT DISTINCT unnest(prospects).codigo AS id FROM prospects),
ra2 AS (SELECT id FROM ra WHERE id IS NOT NULL),
la AS (SELECT DISTINCT applicant_id AS id FROM applicants),
rj AS (SELECT DISTINCT job_id AS id FROM prospects),
lj AS (SELECT DISTINCT job_id AS id FROM job_openings)
SELECT 'applicant' AS entity, id, 'missing' AS state FROM ra2 WHERE id NOT IN (SELECT id FROM la)
UNION ALL SELECT 'applicant', id, 'extra' FROM la WHERE id NOT IN (SELECT id FROM ra2)
UNION ALL SELECT 'job', id, 'missing' FROM rj WHERE id NOT IN (SELECT id FROM lj)
UNION ALL SELECT 'job', id, 'extra' FROM lj WHERE id NOT IN (SELECT id FROM rj)
