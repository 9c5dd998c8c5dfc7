"""Hiring jobs: consolidate applications with jobs and applicants, clean text, derive match features, label.

The three keyed exports (jobs, applicants, applications per job) are read
with explicit nested schemas.  Applications are exploded row-locally and
joined twice; job-level features (keywords) are derived once per job and
joined, never recomputed per application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tidemark.functions import text as TX
from tidemark.operators import text_features as TF
from tidemark.operators.top_matches import sparse_vectors, top_matches
from tidemark.plans.common import output_dir
from tidemark.session import materialize
from tidemark.sources.keyed_json import read_keyed_json
from tidemark.sources.sinks import overwrite_table, write_table
from tidemark.sources.tables import read_parquet

APP_KEYS = ["id_vaga", "pos"]
VOCABULARY = "term string, total bigint, df bigint, idf double, index int"


def _struct(*names):
    return StructType([StructField(n, StringType()) for n in names])


JOB_SCHEMA = StructType([
    StructField("job_id", StringType()),
    StructField("informacoes_basicas", _struct(
        "data_requicisao", "titulo_vaga", "vaga_sap", "cliente", "requisitante", "analista_responsavel",
        "tipo_contratacao", "prioridade_vaga", "origem_vaga", "objetivo_vaga")),
    StructField("perfil_vaga", _struct(
        "pais", "estado", "cidade", "local_trabalho", "vaga_especifica_para_pcd", "faixa_etaria", "nivel profissional",
        "nivel_academico", "nivel_ingles", "nivel_espanhol", "outro_idioma", "areas_atuacao", "principais_atividades",
        "competencia_tecnicas_e_comportamentais", "demais_observacoes")),
    StructField("beneficios", _struct("valor_venda", "valor_compra_1", "valor_compra_2")),
])

APPLICANT_SCHEMA = StructType([
    StructField("applicant_id", StringType()),
    StructField("infos_basicas", _struct(
        "nome", "email", "telefone", "local", "objetivo_profissional", "data_criacao", "data_atualizacao",
        "inserido_por")),
    StructField("informacoes_pessoais", _struct(
        "data_nascimento", "sexo", "estado_civil", "pcd", "endereco", "url_linkedin")),
    StructField("informacoes_profissionais", _struct(
        "titulo_profissional", "area_atuacao", "conhecimentos_tecnicos", "certificacoes", "outras_certificacoes",
        "remuneracao", "nivel_profissional")),
    StructField("formacao_e_idiomas", _struct(
        "nivel_academico", "nivel_ingles", "nivel_espanhol", "outro_idioma", "instituicao_ensino_superior",
        "ano_conclusao")),
    StructField("cv_pt", StringType()),
    StructField("cargo_atual", _struct("cargo", "data_admissao")),
])

PROSPECT_SCHEMA = StructType([
    StructField("job_id", StringType()),
    StructField("titulo", StringType()),
    StructField("modalidade", StringType()),
    StructField("prospects", ArrayType(_struct(
        "nome", "codigo", "situacao_candidado", "data_candidatura", "ultima_atualizacao", "comentario", "recrutador"))),
])

HIRED_STATUSES = ["contratado pela decision", "contratado como hunting", "proposta aceita"]
NOT_HIRED_STATUSES = [
    "nao aprovado pelo cliente", "desistiu", "nao aprovado pelo rh", "nao aprovado pelo requisitante",
    "sem interesse nesta vaga", "desistiu da contratacao", "recusado",
]


def _read(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "job_openings", JOB_SCHEMA)


def applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "applicants", APPLICANT_SCHEMA)


def prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "prospects", PROSPECT_SCHEMA)


def non_empty(df: DataFrame, key: str) -> F.Column:
    """True when any column other than ``key`` is not null."""
    cond = None
    for c in df.columns:
        if c != key:
            cond = F.col(c).isNotNull() if cond is None else cond | F.col(c).isNotNull()
    return cond


def explode_applications(pros: DataFrame) -> DataFrame:
    """One row per element of each job's application list, with its 0-based position."""
    return pros.select(F.col("job_id").alias("id_vaga"), F.posexplode("prospects").alias("pos", "p")).select(
        "id_vaga", F.col("pos").cast("int").alias("pos"), "p.*"
    )


def application_parts(pros: DataFrame, job: DataFrame, cand: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Flat columns of the applications, of the jobs and of the non-empty applicant records, each by itself."""
    apps = explode_applications(pros)
    pv = "perfil_vaga"
    job_cols = job.select(
        F.col("job_id").alias("id_vaga"),
        *[F.col(f"informacoes_basicas.{c}").alias(c) for c in
          ("titulo_vaga", "vaga_sap", "cliente", "tipo_contratacao", "objetivo_vaga")],
        F.col(f"{pv}.estado").alias("estado_vaga"), F.col(f"{pv}.cidade").alias("cidade_vaga"),
        F.col(f"{pv}.vaga_especifica_para_pcd").alias("vaga_especifica_para_pcd"),
        F.col(f"{pv}.faixa_etaria").alias("faixa_etaria_vaga"),
        F.col(f"{pv}.`nivel profissional`").alias("nivel_profissional_vaga"),
        F.col(f"{pv}.nivel_academico").alias("nivel_academico_vaga"),
        F.col(f"{pv}.nivel_ingles").alias("ingles_vaga"), F.col(f"{pv}.nivel_espanhol").alias("espanhol_vaga"),
        F.col(f"{pv}.outro_idioma").alias("outro_idioma_vaga"), F.col(f"{pv}.areas_atuacao").alias("area_atuacao_vaga"),
        F.col(f"{pv}.principais_atividades").alias("principais_atividades_vaga"),
        F.col(f"{pv}.competencia_tecnicas_e_comportamentais").alias("competencia_tec_e_comp_vaga"),
        *[F.col(f"beneficios.{c}").alias(c) for c in ("valor_venda", "valor_compra_1", "valor_compra_2")],
    )
    cand_cols = cand.where(non_empty(cand, "applicant_id")).select(
        F.col("applicant_id").alias("id_candidato"),
        F.col("infos_basicas.nome").alias("nome"), F.col("informacoes_pessoais.pcd").alias("pcd"),
        F.col("infos_basicas.email").alias("email"), F.col("infos_basicas.local").alias("local_candidato"),
        F.col("infos_basicas.objetivo_profissional").alias("objetivo_profissional"),
        *[F.col(f"informacoes_profissionais.{c}").alias(c) for c in
          ("titulo_profissional", "area_atuacao", "conhecimentos_tecnicos", "certificacoes", "outras_certificacoes",
           "remuneracao", "nivel_profissional")],
        *[F.col(f"formacao_e_idiomas.{c}").alias(c) for c in
          ("nivel_academico", "nivel_ingles", "nivel_espanhol", "outro_idioma")],
        "cargo_atual", F.col("cv_pt").alias("cv"),
    )
    a = apps.select(
        "id_vaga", "pos", F.col("codigo").alias("id_candidato"), "situacao_candidado", "recrutador",
        "data_candidatura", "comentario",
        F.coalesce((F.col("situacao_candidado") == "Contratado pela Decision").cast("int"), F.lit(0)).alias("contratado"),
    )
    return a, job_cols, cand_cols


def join_parts(a: DataFrame, job_cols: DataFrame, cand_cols: DataFrame) -> DataFrame:
    out = a.join(cand_cols, "id_candidato", "inner").join(job_cols, "id_vaga", "left")
    first = ["id_vaga", "pos", "id_candidato", "situacao_candidado", "recrutador", "data_candidatura", "comentario",
             "contratado"]
    return out.select(*first, *[c for c in job_cols.columns if c != "id_vaga"],
                      *[c for c in cand_cols.columns if c != "id_candidato"])


def consolidate(pros: DataFrame, job: DataFrame, cand: DataFrame) -> DataFrame:
    """Applications joined with job fields (left) and non-empty applicant records (inner), 46 flat columns."""
    return join_parts(*application_parts(pros, job, cand))


def consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    return consolidate(prospects(spark, data_dir), jobs(spark, data_dir), applicants(spark, data_dir))


def applications_consolidate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per application with its job and applicant fields; written as Parquet."""
    df = consolidated(spark, data_dir)
    write_table(df, output_dir(spark, data_dir, "applications", out_dir))
    return df


KEEP_RAW = {"id_vaga", "id_candidato", "pos", "contratado"}


def clean_columns(df: DataFrame, keep=()) -> DataFrame:
    """Clean every text column once (ids, numbers and ``keep`` kept); non-text columns such as structs become 'vazio'."""
    cols = []
    for f in df.schema.fields:
        if f.name in KEEP_RAW or f.name in keep or f.dataType.simpleString() in ("int", "bigint", "double"):
            cols.append(F.col(f.name))
        else:
            cols.append(TX.clean_any(df.schema, f.name).alias(f.name))
    return df.select(*cols)


def cleaned_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of ``consolidated`` with clean texts and canonical contract types.

    Texts are cleaned before the joins: once for each job and applicant, however many applications they have.
    """
    a, job, cand = application_parts(prospects(spark, data_dir), jobs(spark, data_dir), applicants(spark, data_dir))
    job = job.withColumn("tipo_contratacao", TX.canonical_contract_type("tipo_contratacao"))
    job = clean_columns(job, keep={"tipo_contratacao"})
    d = join_parts(clean_columns(a), job, clean_columns(cand))
    # The texts of an unknown job are missing.
    d = d.fillna(TX.MISSING, [c for c in job.columns if c != "id_vaga"])
    return d.select(*[c for c in d.columns if c != "tipo_contratacao"], "tipo_contratacao")


def job_keywords_table(job: DataFrame, n: int = 20) -> DataFrame:
    """Keywords of each job from its cleaned activities and competences texts."""
    text = F.concat_ws(" ", TX.clean_text(F.col("perfil_vaga.principais_atividades")),
                       TX.clean_text(F.col("perfil_vaga.competencia_tecnicas_e_comportamentais")))
    docs = job.select("job_id", text.alias("_doc"))
    return TF.top_keywords(docs, "job_id", "_doc", TX.portuguese_stopwords(), n)


def known_keywords(name: str) -> F.Column:
    """A job's keywords; an unknown job has those of missing texts, which clean to 'vazio'."""
    return F.coalesce(name, F.array(F.lit("vazio")))


def match_features(clean: DataFrame, job: DataFrame, max_features: int = 500):
    """(features, vocabulary): cleaned applications with flags, keywords, hits, cosine and contract type."""
    kw = job_keywords_table(job).select(F.col("job_id").alias("id_vaga"), F.col("keywords").alias("keywords_vaga"))
    d = clean.join(kw, "id_vaga", "left").withColumn("keywords_vaga", known_keywords("keywords_vaga"))
    d = materialize(d)
    cos, vocab = TF.pair_cosine(d.select(*APP_KEYS, "cv", "principais_atividades_vaga"), APP_KEYS, "cv",
                                "principais_atividades_vaga", max_features)
    d = d.join(cos.withColumnRenamed("cosine", "match_cv_atividade"), APP_KEYS, "left")
    d = d.select(
        "*",
        TX.equal_flag("nivel_ingles", "ingles_vaga").alias("match_ingles"),
        TX.equal_flag("nivel_academico", "nivel_academico_vaga").alias("match_nivel_academico"),
        TX.contains_flag("area_atuacao", "area_atuacao_vaga").alias("match_area_atuacao"),
        TX.equal_flag("local_candidato", "cidade_vaga").alias("match_localidade"),
        TX.equal_flag("pcd", "vaga_especifica_para_pcd").alias("match_pcd"),
        TX.keyword_hits("cv", "keywords_vaga").alias("qtd_keywords_cv"),
    )
    return d, vocab


FEATURE_COLUMNS = ["id_vaga", "pos", "match_ingles", "match_nivel_academico", "match_area_atuacao",
                   "match_localidade", "match_pcd", "keywords_vaga", "qtd_keywords_cv", "match_cv_atividade",
                   "tipo_contratacao"]


def application_match_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned applications with match features; the full cleaned table and the vocabulary are written."""
    d, vocab = match_features(cleaned_applications(spark, data_dir), jobs(spark, data_dir))
    path = output_dir(spark, data_dir, "application_features", out_dir)
    write_table(d, path)
    write_table(vocab, output_dir(spark, data_dir, "cosine_vocabulary", out_dir))
    return spark.read.parquet(path).select(*FEATURE_COLUMNS)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised CV text per applicant."""
    return applicants(spark, data_dir).select("applicant_id", TX.clean_text("cv_pt").alias("cv_clean"))


def canonical_contract_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical contract category per job."""
    return jobs(spark, data_dir).select(
        "job_id", TX.canonical_contract_type(F.col("informacoes_basicas.tipo_contratacao")).alias("tipo_contratacao")
    )


def job_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty most frequent non-stop-word terms of each job's activities and competences."""
    return job_keywords_table(jobs(spark, data_dir))


def keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the job's keywords occur in the applicant's cleaned CV, per application."""
    # The CV is cleaned below the join: above it the optimizer would inline the cleaning into the
    # per-keyword test and clean each CV once per keyword.
    apps = consolidated(spark, data_dir).select(*APP_KEYS, TX.clean_text("cv").alias("cv"))
    kw = job_keywords_table(jobs(spark, data_dir)).select(F.col("job_id").alias("id_vaga"), "keywords")
    d = apps.join(kw, "id_vaga", "left").withColumn("keywords", known_keywords("keywords"))
    return d.select(*APP_KEYS, TX.keyword_hits("cv", "keywords").alias("qtd_keywords_cv"))


def labelled(apps: DataFrame) -> DataFrame:
    """Status cleaned, hire label (1, 0 or null) and subset 'labelled' or 'pending'."""
    status = TX.clean_text("situacao_candidado")
    label = F.when(status.isin(HIRED_STATUSES), 1).when(status.isin(NOT_HIRED_STATUSES), 0)
    return apps.withColumn("status", status).withColumn("contratado", label.cast("int")).withColumn(
        "subset", F.when(F.col("contratado").isNotNull(), "labelled").otherwise("pending")
    )


def label_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hired, not hired or pending label of each application from its cleaned status."""
    return labelled(consolidated(spark, data_dir)).select(*APP_KEYS, "status", "contratado", "subset")


def flatten_sections(df: DataFrame, sep: str = "__") -> DataFrame:
    """Struct columns become one column per field named ``<section><sep><field>``; scalars keep their names."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StructType):
            cols += [F.col(f"`{f.name}`.`{g.name}`").alias(f"{f.name}{sep}{g.name}") for g in f.dataType.fields]
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def flatten_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicant records flattened one level into section__field columns."""
    return flatten_sections(applicants(spark, data_dir))


def reconcile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids referenced by applications but not loaded ('missing'), and loaded but never referenced ('extra')."""
    pros = prospects(spark, data_dir)
    ref_app = explode_applications(pros).where(F.col("codigo").isNotNull()).select(F.col("codigo").alias("id")).distinct()
    loaded_app = applicants(spark, data_dir).select(F.col("applicant_id").alias("id")).distinct()
    ref_job = pros.select(F.col("job_id").alias("id")).distinct()
    loaded_job = jobs(spark, data_dir).select(F.col("job_id").alias("id")).distinct()

    def diff(entity, ref, loaded):
        missing = ref.join(loaded, "id", "left_anti").select(F.lit(entity).alias("entity"), "id", F.lit("missing").alias("state"))
        extra = loaded.join(ref, "id", "left_anti").select(F.lit(entity).alias("entity"), "id", F.lit("extra").alias("state"))
        return missing.unionByName(extra)

    return diff("applicant", ref_app, loaded_app).unionByName(diff("job", ref_job, loaded_job))


def seeded_hash(seed, *cols) -> F.Column:
    """Lower-case hex MD5 of ``'<seed>:<col1>:<col2>...'`` (reproducible anywhere)."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols]))


def sample_applicants(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``n`` applicants without replacement (all if fewer), reproducible from ``seed``."""
    a = applicants(spark, data_dir).select("applicant_id", seeded_hash(seed, "applicant_id").alias("h"))
    top = a.orderBy("h", "applicant_id").limit(n)
    from pyspark.sql import Window

    return top.select("applicant_id", F.row_number().over(Window.orderBy("h", "applicant_id")).cast("int").alias("rank"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and share of each raw application status, most frequent first."""
    apps = explode_applications(prospects(spark, data_dir)).where(F.col("situacao_candidado").isNotNull())
    counts = apps.groupBy("situacao_candidado").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_t"))
    return counts.join(F.broadcast(total), F.lit(True)).select("situacao_candidado", "n", (F.col("n") / F.col("_t")).alias("share")).orderBy(
        F.col("n").desc(), "situacao_candidado"
    )


def pair_cosine(spark: SparkSession, data_dir: str, max_features: int = 500, out_dir: str | None = None) -> DataFrame:
    """Cosine of each application's cleaned CV and job activities in a shared 500-term TF-IDF space.

    The fitted vocabulary (term, df, idf, index) is written for reuse when scoring.
    """
    apps = materialize(consolidated(spark, data_dir).select(
        *APP_KEYS, TX.clean_text("cv").alias("cv"), TX.clean_text("principais_atividades_vaga").alias("act")
    ))
    scores, vocab = TF.pair_cosine(apps, APP_KEYS, "cv", "act", max_features)
    write_table(vocab, output_dir(spark, data_dir, "cosine_vocabulary", out_dir))
    return scores.withColumnRenamed("cosine", "match_cv_atividade")


def kept_vocabulary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The vocabulary that ``pair_cosine`` fitted and kept; it is fitted now if there is none yet."""
    path = output_dir(spark, data_dir, "cosine_vocabulary", out_dir)
    kept = read_parquet(spark, path, VOCABULARY, missing_ok=True)
    if kept.isEmpty():
        pair_cosine(spark, data_dir, out_dir=out_dir)
        kept = read_parquet(spark, path, VOCABULARY)
    return kept


def recommend(pros: DataFrame, job: DataFrame, cand: DataFrame, vocab: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` applicants for each job whose CVs fit its activities best and who have not applied to it.

    Texts are compared in the space of ``vocab`` (term, idf, index); nothing is
    refitted.  Pairs that share no term are never recommended.
    """
    def vectors(table: DataFrame, key: str, text) -> DataFrame:
        clean = table.select(key, TX.clean_text(text).alias("text")).where("text <> 'vazio'")
        weights = TF.tfidf_weights(TF.term_counts(clean, [key], "text"), vocab, [key])
        return sparse_vectors(weights.join(F.broadcast(vocab.select("term", "index")), "term"), key)

    applied = explode_applications(pros).select(F.col("codigo").alias("applicant_id"), "id_vaga").distinct()
    barred = applied.groupBy("applicant_id").agg(F.collect_list("id_vaga").alias("barred"))
    cvs = vectors(cand, "applicant_id", "cv_pt").join(barred, "applicant_id", "left")
    size = vocab.agg(F.max("index")).first()[0]
    return top_matches(vectors(job, "job_id", "perfil_vaga.principais_atividades"), cvs, (size or 0) + 1, top, "job_id", "applicant_id")


def candidate_recommendation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten applicants for every job who have not applied to it."""
    vocab = kept_vocabulary(spark, data_dir, out_dir)
    return recommend(prospects(spark, data_dir), jobs(spark, data_dir), applicants(spark, data_dir), vocab)


def tfidf_vectors(spark: SparkSession, data_dir: str, max_features: int = 100, out_dir: str | None = None) -> DataFrame:
    """Unit-length TF-IDF weights of each job's title, activities and competences over a 100-term vocabulary."""
    j = jobs(spark, data_dir)
    doc = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in (
        "informacoes_basicas.titulo_vaga", "perfil_vaga.principais_atividades",
        "perfil_vaga.competencia_tecnicas_e_comportamentais")])
    docs = j.select("job_id", doc.alias("_doc"))
    tf = TF.term_counts(docs, ["job_id"], "_doc")
    vocab = TF.fit_vocabulary(tf, docs.count(), max_features)
    write_table(vocab, output_dir(spark, data_dir, "job_vocabulary", out_dir))
    return TF.tfidf_weights(tf, vocab, ["job_id"]).where(F.col("weight") != 0)


def funnel(apps: DataFrame) -> DataFrame:
    """Applications, people and outcomes per client and recruiter, per client, and over all.

    ``apps`` has ``cliente``, ``recrutador``, ``id_candidato`` and the label
    ``contratado``.  Each person counts once in each group.  One pass over the
    applications feeds all three levels.
    """
    named = apps.select(TX.clean_text("cliente").alias("client"), TX.clean_text("recrutador").alias("recruiter"), "id_candidato", "contratado")
    hired, rejected = F.count_if(F.col("contratado") == 1), F.count_if(F.col("contratado") == 0)
    level = F.when(F.grouping_id() == 0, "recruiter").when(F.grouping_id() == 1, "client").otherwise("all")
    levels = named.groupingSets([["client", "recruiter"], ["client"], []], "client", "recruiter").agg(
        level.alias("level"),
        F.count(F.lit(1)).alias("n_applications"),
        F.count_distinct("id_candidato").alias("n_applicants"),
        hired.alias("n_hired"),
        rejected.alias("n_rejected"),
        F.count_if(F.col("contratado").isNull()).alias("n_pending"),
    )
    decided = F.col("n_hired") + F.col("n_rejected")
    counts = ["n_applications", "n_applicants", "n_hired", "n_rejected", "n_pending"]
    return levels.select("level", "client", "recruiter", *counts, F.when(decided > 0, F.col("n_hired") / decided).alias("hire_rate"))


def hiring_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hiring funnel per client and recruiter, with subtotals."""
    return funnel(labelled(consolidated(spark, data_dir)))


EXPORTS = {"applicant": ("applicant_id", APPLICANT_SCHEMA), "job": ("job_id", JOB_SCHEMA), "prospect": ("job_id", PROSPECT_SCHEMA)}


def load_keyed_exports(spark: SparkSession, paths: dict[str, str], out_dir: str) -> DataFrame:
    """Load hiring exports, each one JSON object keyed by id, into one typed table each below ``out_dir``.

    ``paths`` maps 'applicant', 'job' or 'prospect' to its file or folder.
    Returns every member as ``entity``, ``id`` and ``record``, the stored row
    as JSON text without its null fields.
    """
    loaded = None
    for entity, path in paths.items():
        key, schema = EXPORTS[entity]
        fields = StructType([f for f in schema.fields if f.name != key])
        table = overwrite_table(read_keyed_json(spark, path, fields, key), f"{out_dir}/{entity}")
        record = F.to_json(F.struct(*[F.col(f"`{f.name}`") for f in fields]))
        members = table.select(F.lit(entity).alias("entity"), F.col(key).alias("id"), record.alias("record"))
        loaded = members if loaded is None else loaded.unionByName(members)
    return loaded
