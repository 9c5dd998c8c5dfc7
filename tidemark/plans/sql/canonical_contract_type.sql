-- Canonical contract category per job: folded, replaced, sorted distinct terms, first matching rule.
WITH t AS (
    SELECT job_id, informacoes_basicas.tipo_contratacao AS raw,
           array_to_string(list_sort(list_distinct(list_filter(regexp_split_to_array(regexp_replace(replace(replace(replace(replace(replace(strip_accents(regexp_replace(lower(trim(informacoes_basicas.tipo_contratacao)), '[\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]', ' ', 'g')), 'pj/autonomo', 'pj_autonomo'), 'clt full', 'clt_full'), 'clt cotas', 'clt_cotas'), 'candidato podera escolher', ''), 'estagiario', 'estagio'), '[^a-z0-9_\s]', '', 'g'), '\s+'),
                                                             lambda s: s <> ''))), '_') AS joined
    FROM job_openings
)
SELECT job_id,
       CASE WHEN raw IS NULL OR regexp_matches(raw, '^\s*$') THEN 'vazio' ELSE CASE WHEN contains(joined, 'clt_cotas_cooperado_estagio_hunting_pj_autonomo') THEN 'clt_cotas_cooperado_estagio_hunting_pj_autonomo' WHEN contains(joined, 'clt_cotas_cooperado_estagio_pj_autonomo') THEN 'clt_cotas_cooperado_estagio_pj_autonomo' WHEN contains(joined, 'clt_cotas_clt_full_cooperado_estagio_pj_autonomo') THEN 'clt_cotas_clt_full_cooperado_estagio_pj_autonomo' WHEN contains(joined, 'clt_cotas_clt_full_cooperado_pj_autonomo') THEN 'clt_cotas_clt_full_cooperado_pj_autonomo' WHEN contains(joined, 'clt_cotas_clt_full_pj_autonomo') THEN 'clt_cotas_clt_full_pj_autonomo' WHEN contains(joined, 'clt_cotas_pj_autonomo') THEN 'clt_cotas_pj_autonomo' WHEN contains(joined, 'clt_full_cooperado_pj_autonomo') THEN 'clt_full_cooperado_pj_autonomo' WHEN contains(joined, 'clt_full_hunting_pj_autonomo') THEN 'clt_full_hunting_pj_autonomo' WHEN contains(joined, 'cooperado_hunting_pj_autonomo') THEN 'cooperado_hunting_pj_autonomo' WHEN contains(joined, 'cooperado_pj_autonomo') THEN 'cooperado_pj_autonomo' WHEN contains(joined, 'clt_cotas_cooperado') THEN 'clt_cotas_cooperado' WHEN contains(joined, 'clt_cotas_clt_full') THEN 'clt_cotas_clt_full' WHEN contains(joined, 'clt_full_cooperado') THEN 'clt_full_cooperado' WHEN contains(joined, 'clt_full_hunting') THEN 'clt_full_hunting' WHEN contains(joined, 'clt_full_pj_autonomo') THEN 'clt_full_pj_autonomo' WHEN contains(joined, 'pj_autonomo_hunting') THEN 'pj_autonomo_hunting' WHEN contains(joined, 'clt_full') THEN 'clt_full' WHEN contains(joined, 'pj_autonomo') THEN 'pj_autonomo' WHEN contains(joined, 'hunting') THEN 'hunting' WHEN contains(joined, 'cooperado') THEN 'cooperado' WHEN contains(joined, 'clt_cotas') THEN 'clt_cotas' WHEN contains(joined, 'estagio') THEN 'estagio' WHEN joined <> '' THEN joined ELSE 'vazio' END END AS tipo_contratacao
FROM t
