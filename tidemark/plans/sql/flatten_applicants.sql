-- Applicant records flattened one level into section__field columns.
SELECT applicant_id,
       infos_basicas."nome" AS infos_basicas__nome,
       infos_basicas."email" AS infos_basicas__email,
       infos_basicas."telefone" AS infos_basicas__telefone,
       infos_basicas."local" AS infos_basicas__local,
       infos_basicas."objetivo_profissional" AS infos_basicas__objetivo_profissional,
       infos_basicas."data_criacao" AS infos_basicas__data_criacao,
       infos_basicas."data_atualizacao" AS infos_basicas__data_atualizacao,
       infos_basicas."inserido_por" AS infos_basicas__inserido_por,
       informacoes_pessoais."data_nascimento" AS informacoes_pessoais__data_nascimento,
       informacoes_pessoais."sexo" AS informacoes_pessoais__sexo,
       informacoes_pessoais."estado_civil" AS informacoes_pessoais__estado_civil,
       informacoes_pessoais."pcd" AS informacoes_pessoais__pcd,
       informacoes_pessoais."endereco" AS informacoes_pessoais__endereco,
       informacoes_pessoais."url_linkedin" AS informacoes_pessoais__url_linkedin,
       informacoes_profissionais."titulo_profissional" AS informacoes_profissionais__titulo_profissional,
       informacoes_profissionais."area_atuacao" AS informacoes_profissionais__area_atuacao,
       informacoes_profissionais."conhecimentos_tecnicos" AS informacoes_profissionais__conhecimentos_tecnicos,
       informacoes_profissionais."certificacoes" AS informacoes_profissionais__certificacoes,
       informacoes_profissionais."outras_certificacoes" AS informacoes_profissionais__outras_certificacoes,
       informacoes_profissionais."remuneracao" AS informacoes_profissionais__remuneracao,
       informacoes_profissionais."nivel_profissional" AS informacoes_profissionais__nivel_profissional,
       formacao_e_idiomas."nivel_academico" AS formacao_e_idiomas__nivel_academico,
       formacao_e_idiomas."nivel_ingles" AS formacao_e_idiomas__nivel_ingles,
       formacao_e_idiomas."nivel_espanhol" AS formacao_e_idiomas__nivel_espanhol,
       formacao_e_idiomas."outro_idioma" AS formacao_e_idiomas__outro_idioma,
       formacao_e_idiomas."instituicao_ensino_superior" AS formacao_e_idiomas__instituicao_ensino_superior,
       formacao_e_idiomas."ano_conclusao" AS formacao_e_idiomas__ano_conclusao,
       cv_pt,
       cargo_atual.cargo AS cargo_atual__cargo,
       cargo_atual.data_admissao AS cargo_atual__data_admissao
FROM applicants
