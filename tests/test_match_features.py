"""Application match features checked against direct pandas computations on the same consolidated rows."""

import numpy as np
from pyspark.sql import functions as F

from tidemark.functions import text as TX
from tidemark.plans import hiring

KEYS = ["id_vaga", "pos"]
CLEANED = ["nivel_ingles", "ingles_vaga", "nivel_academico", "nivel_academico_vaga", "local_candidato",
           "cidade_vaga", "pcd", "vaga_especifica_para_pcd", "area_atuacao", "area_atuacao_vaga", "cv"]


def test_match_features_follow_their_definitions(spark, sf001, out_dir):
    got = hiring.application_match_features(spark, sf001, out_dir=out_dir).toPandas().set_index(KEYS).sort_index()
    apps = hiring.consolidated(spark, sf001)
    schema = apps.schema
    raw = apps.select(*KEYS, *[TX.clean_any(schema, c).alias(c) for c in CLEANED],
                      TX.canonical_contract_type("tipo_contratacao").alias("tipo")).toPandas()
    raw = raw.set_index(KEYS).sort_index()
    assert list(got.index) == list(raw.index)
    assert not got.index.duplicated().any()

    def eq(a, b):
        return (raw[a] == raw[b]).astype(int)

    assert (got["match_ingles"] == eq("nivel_ingles", "ingles_vaga")).all()
    assert (got["match_nivel_academico"] == eq("nivel_academico", "nivel_academico_vaga")).all()
    assert (got["match_localidade"] == eq("local_candidato", "cidade_vaga")).all()
    assert (got["match_pcd"] == eq("pcd", "vaga_especifica_para_pcd")).all()
    inside = [int(a in b) for a, b in zip(raw["area_atuacao"], raw["area_atuacao_vaga"])]
    assert list(got["match_area_atuacao"]) == inside
    assert (got["tipo_contratacao"] == raw["tipo"]).all()

    hits = [sum(1 for k in set(kw) if k in cv) for kw, cv in zip(got["keywords_vaga"], raw["cv"])]
    assert list(got["qtd_keywords_cv"]) == hits

    kw = hiring.job_keywords(spark, sf001).toPandas().set_index("job_id")["keywords"]
    for (job, _), words in got["keywords_vaga"].items():
        assert list(words) == (list(kw[job]) if job in kw.index else ["vazio"])

    cos = hiring.pair_cosine(spark, sf001, out_dir=out_dir).toPandas().set_index(KEYS).sort_index()
    assert np.allclose(got["match_cv_atividade"].to_numpy(), cos["match_cv_atividade"].to_numpy(), atol=1e-9)


def test_match_features_write_full_cleaned_table(spark, sf001, out_dir):
    hiring.application_match_features(spark, sf001, out_dir=out_dir)
    stored = spark.read.parquet(f"{out_dir}/application_features")
    consolidated = hiring.consolidated(spark, sf001)
    assert set(consolidated.columns) <= set(stored.columns)
    assert stored.count() == consolidated.count()
    assert stored.where(F.col("cargo_atual") != "vazio").count() == 0


def test_keyword_hits_count_each_job_keyword_once(spark, sf001):
    got = hiring.keyword_hits(spark, sf001).toPandas().set_index(KEYS).sort_index()
    apps = hiring.consolidated(spark, sf001).select(*KEYS, TX.clean_text("cv").alias("cv")).toPandas()
    apps = apps.set_index(KEYS).sort_index()
    kw = hiring.job_keywords(spark, sf001).toPandas().set_index("job_id")["keywords"]
    want = [sum(1 for k in set(kw[job]) if k in cv) if job in kw.index else int("vazio" in cv)
            for (job, _), cv in apps["cv"].items()]
    assert list(got.index) == list(apps.index)
    assert list(got["qtd_keywords_cv"]) == want


def test_texts_are_cleaned_once_per_job_and_applicant(spark, tmp_path):
    # Made-up records: one applicant with three applications, one of them to a job that is not listed.
    def landed(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    landed("job_openings", [("1", {"titulo_vaga": "Programação"}, {"estado": "São Paulo"}, None)], hiring.JOB_SCHEMA)
    landed("applicants", [("7", {"nome": "João"}, None, None, None, "CV  de Ação", None)], hiring.APPLICANT_SCHEMA)
    asked = [{"codigo": "7", "situacao_candidado": "Não"}]
    landed("prospects", [("1", None, None, asked * 2), ("2", None, None, asked)], hiring.PROSPECT_SCHEMA)
    rows = hiring.cleaned_applications(spark, str(tmp_path)).orderBy("id_vaga", "pos")
    columns = ["id_vaga", "pos", "cv", "titulo_vaga", "estado_vaga", "cidade_vaga", "tipo_contratacao", "situacao_candidado"]
    assert [tuple(r) for r in rows.select(*columns).collect()] == [
        ("1", 0, "cv de acao", "programacao", "sao paulo", "vazio", "vazio", "nao"),
        ("1", 1, "cv de acao", "programacao", "sao paulo", "vazio", "vazio", "nao"),
        ("2", 0, "cv de acao", "vazio", "vazio", "vazio", "vazio", "nao"),
    ]
    plan = rows.select("cv")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("regexp_replace")
