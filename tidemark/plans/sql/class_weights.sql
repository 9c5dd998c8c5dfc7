-- Per-class training weights over the train rows of the split.
WITH apps AS (
    SELECT e.job_id AS id_vaga, e.pos, e.p.codigo AS id_candidato, e.p.situacao_candidado AS situacao_candidado, e.p
    FROM (SELECT job_id, unnest(prospects) AS p, CAST(generate_subscripts(prospects, 1) - 1 AS INTEGER) AS pos
          FROM prospects) e
), cand AS (
    SELECT * FROM applicants
    WHERE infos_basicas IS NOT NULL OR informacoes_pessoais IS NOT NULL OR informacoes_profissionais IS NOT NULL
       OR formacao_e_idiomas IS NOT NULL OR cv_pt IS NOT NULL OR cargo_atual IS NOT NULL
), kept AS (SELECT apps.*, cand.cv_pt AS cv FROM apps JOIN cand ON apps.id_candidato = cand.applicant_id),
lab AS (
    SELECT id_vaga, pos, cv, CASE WHEN situacao_candidado IS NULL OR regexp_matches(situacao_candidado, '^\s*$') THEN 'vazio' ELSE trim(regexp_replace(regexp_replace(strip_accents(regexp_replace(lower(trim(situacao_candidado)), '[\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]', ' ', 'g')), '[^a-z0-9\s,]', '', 'g'), '\s+', ' ', 'g')) END AS status FROM kept
), labelled AS (
    SELECT id_vaga, pos, cv, status,
           CASE WHEN status IN ('contratado pela decision', 'contratado como hunting', 'proposta aceita') THEN 1
                WHEN status IN ('nao aprovado pelo cliente', 'desistiu', 'nao aprovado pelo rh',
                                'nao aprovado pelo requisitante', 'sem interesse nesta vaga',
                                'desistiu da contratacao', 'recusado') THEN 0 END AS contratado
    FROM lab
),
h AS (SELECT id_vaga, pos, contratado, md5('42:' || id_vaga || ':' || pos) AS h FROM labelled WHERE contratado IS NOT NULL),
r AS (
    SELECT *, row_number() OVER (PARTITION BY contratado ORDER BY h, id_vaga, pos) AS rn,
           count(*) OVER (PARTITION BY contratado) AS m
    FROM h
), split AS (
    SELECT id_vaga, pos, contratado, CASE WHEN rn <= floor((m * 3 + 5) / 10) THEN 'test' ELSE 'train' END AS split FROM r
),
c AS (SELECT contratado, count(*) AS n FROM split WHERE split = 'train' GROUP BY contratado),
t AS (SELECT sum(CASE WHEN contratado = 0 THEN n END) AS neg, sum(CASE WHEN contratado = 1 THEN n END) AS pos FROM c)
SELECT contratado, n,
       CASE WHEN contratado = 1 THEN CASE WHEN t.pos > 0 THEN coalesce(t.neg, 0) / t.pos ELSE 1.0 END ELSE 1.0 END AS weight
FROM c, t
