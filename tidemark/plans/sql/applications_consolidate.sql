-- One row per application with its job fields (left) and non-empty applicant fields (inner).
WITH apps AS (
    SELECT e.job_id AS id_vaga, e.pos, e.p
    FROM (SELECT job_id, unnest(prospects) AS p, CAST(generate_subscripts(prospects, 1) - 1 AS INTEGER) AS pos
          FROM prospects) e
), cand AS (
    SELECT * FROM applicants
    WHERE infos_basicas IS NOT NULL OR informacoes_pessoais IS NOT NULL OR informacoes_profissionais IS NOT NULL
       OR formacao_e_idiomas IS NOT NULL OR cv_pt IS NOT NULL OR cargo_atual IS NOT NULL
)
SELECT a.id_vaga, a.pos, a.p.codigo AS id_candidato, a.p.situacao_candidado AS situacao_candidado,
       a.p.recrutador AS recrutador, a.p.data_candidatura AS data_candidatura, a.p.comentario AS comentario,
       CAST(coalesce(a.p.situacao_candidado = 'Contratado pela Decision', false) AS INTEGER) AS contratado,
       j.informacoes_basicas.titulo_vaga AS titulo_vaga, j.informacoes_basicas.vaga_sap AS vaga_sap,
       j.informacoes_basicas.cliente AS cliente, j.informacoes_basicas.tipo_contratacao AS tipo_contratacao,
       j.informacoes_basicas.objetivo_vaga AS objetivo_vaga,
       j.perfil_vaga.estado AS estado_vaga, j.perfil_vaga.cidade AS cidade_vaga,
       j.perfil_vaga.vaga_especifica_para_pcd AS vaga_especifica_para_pcd,
       j.perfil_vaga.faixa_etaria AS faixa_etaria_vaga, j.perfil_vaga."nivel profissional" AS nivel_profissional_vaga,
       j.perfil_vaga.nivel_academico AS nivel_academico_vaga, j.perfil_vaga.nivel_ingles AS ingles_vaga,
       j.perfil_vaga.nivel_espanhol AS espanhol_vaga, j.perfil_vaga.outro_idioma AS outro_idioma_vaga,
       j.perfil_vaga.areas_atuacao AS area_atuacao_vaga, j.perfil_vaga.principais_atividades AS principais_atividades_vaga,
       j.perfil_vaga.competencia_tecnicas_e_comportamentais AS competencia_tec_e_comp_vaga,
       j.beneficios.valor_venda AS valor_venda, j.beneficios.valor_compra_1 AS valor_compra_1,
       j.beneficios.valor_compra_2 AS valor_compra_2,
       c.infos_basicas.nome AS nome, c.informacoes_pessoais.pcd AS pcd, c.infos_basicas.email AS email,
       c.infos_basicas."local" AS local_candidato, c.infos_basicas.objetivo_profissional AS objetivo_profissional,
       c.informacoes_profissionais.titulo_profissional AS titulo_profissional,
       c.informacoes_profissionais.area_atuacao AS area_atuacao,
       c.informacoes_profissionais.conhecimentos_tecnicos AS conhecimentos_tecnicos,
       c.informacoes_profissionais.certificacoes AS certificacoes,
       c.informacoes_profissionais.outras_certificacoes AS outras_certificacoes,
       c.informacoes_profissionais.remuneracao AS remuneracao,
       c.informacoes_profissionais.nivel_profissional AS nivel_profissional,
       c.formacao_e_idiomas.nivel_academico AS nivel_academico, c.formacao_e_idiomas.nivel_ingles AS nivel_ingles,
       c.formacao_e_idiomas.nivel_espanhol AS nivel_espanhol, c.formacao_e_idiomas.outro_idioma AS outro_idioma,
       c.cargo_atual AS cargo_atual, c.cv_pt AS cv
FROM apps a JOIN cand c ON a.p.codigo = c.applicant_id
LEFT JOIN job_openings j ON a.id_vaga = j.job_id
