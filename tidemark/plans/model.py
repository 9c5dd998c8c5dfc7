"""Hire model jobs: split, weights, encodings, feature vectors, resampling, training, scoring, persistence.

Every fitted piece (categories, vocabulary, scaler-free feature layout,
model) is learned on training rows only and written as state, so pending
applications are scored later with exactly the same layout.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import classify as C
from tidemark.operators import resample as R
from tidemark.operators import text_features as TF
from tidemark.operators.metrics import classification_report, confusion_matrix, roc_auc
from tidemark.operators.neighbours import approximate_knn, exact_knn
from tidemark.plans import hiring as H
from tidemark.plans.common import output_dir
from tidemark.session import written_once
from tidemark.sources.sinks import write_table

KEYS = H.APP_KEYS
ONE_HOT_COLUMNS = ["tipo_contratacao", "nivel_profissional", "nivel_academico", "nivel_ingles", "nivel_espanhol",
                   "ingles_vaga", "espanhol_vaga", "nivel_academico_vaga"]
NUMERIC_FEATURES = ["match_ingles", "match_nivel_academico", "match_area_atuacao", "match_localidade", "match_pcd",
                    "qtd_keywords_cv", "match_cv_atividade"]
PAIR_TEXTS = ["cv", "principais_atividades_vaga"]
TEXT_COLUMNS = ["cv", "objetivo_profissional", "titulo_vaga", "principais_atividades_vaga"]


def prepared(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned applications with match features, refined label, subset and split, written once and read back."""
    apps = H.consolidated(spark, data_dir).select(*KEYS, "situacao_candidado")
    lab = written_once(H.labelled(apps).select(*KEYS, "status", "contratado", "subset"), "labels")
    feats, _ = H.match_features(H.cleaned_applications(spark, data_dir), H.jobs(spark, data_dir))
    # The split is found on keys and labels alone, so that the texts are only shuffled for one join.
    known = written_once(feats.select(*KEYS).join(lab.where(F.col("subset") == "labelled"), KEYS), "labelled")
    lab = lab.join(split_labelled(known).select(*KEYS, "split"), KEYS, "left")
    d = feats.drop("contratado").join(lab, KEYS)
    # A folder for each run: frames that read an earlier one stay valid.
    path = os.path.join(output_dir(spark, data_dir, "model/prepared", out_dir), uuid.uuid4().hex)
    write_table(d, path)
    return spark.read.parquet(path)


def split_labelled(df: DataFrame, test: float = 0.3, seed: int = 42, prefix: int = 3) -> DataFrame:
    """Reproducible stratified split: per class, the round(test*m) rows with the smallest seeded MD5 are 'test'.

    Ranks inside a class are found without sorting the class in one task:
    rows are bucketed by the hash prefix, bucket counts give each bucket's
    offset, and only rows of the bucket holding the cut are ranked exactly.
    """
    tenths = int(round(test * 10))
    h = H.seeded_hash(seed, *KEYS)
    d = df.select(*KEYS, "contratado", h.alias("_h")).withColumn("_b", F.substring("_h", 1, prefix))
    cnt = d.groupBy("contratado", "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("contratado").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    cnt = cnt.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    total = cnt.groupBy("contratado").agg(F.sum("_c").alias("_m"))
    cnt = cnt.join(total, "contratado").withColumn("_k", F.floor((F.col("_m") * tenths + 5) / 10))
    d = d.join(F.broadcast(cnt.select("contratado", "_b", "_before", "_k")), ["contratado", "_b"])
    rank = F.row_number().over(Window.partitionBy("contratado", "_b").orderBy("_h", *KEYS))
    d = d.withColumn("_r", F.col("_before") + rank)
    return d.select(*KEYS, "contratado", F.when(F.col("_r") <= F.col("_k"), "test").otherwise("train").alias("split"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/30 train-test split of labelled applications keeping class shares, reproducible by seed 42."""
    lab = H.labelled(H.consolidated(spark, data_dir)).where(F.col("subset") == "labelled")
    return split_labelled(lab.select(*KEYS, "contratado"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class training weights from the 'train' rows of the split."""
    return C.class_weights(stratified_split(spark, data_dir).where(F.col("split") == "train"))


def fit_categories(train: DataFrame, cols=ONE_HOT_COLUMNS) -> dict:
    """Sorted distinct values of each categorical column over training rows (small fitted state), from one pass."""
    values = train.unpivot([], list(cols), "column", "value").where("value IS NOT NULL").distinct()
    found = values.orderBy("value").collect()
    return {c: [r["value"] for r in found if r["column"] == c] for c in cols}


def one_hot_rows(df: DataFrame, categories: dict) -> DataFrame:
    """(keys, source_column, value, slot): the category position of each value, null when unseen."""
    parts = []
    for c, cats in categories.items():
        m = F.create_map(*[x for i, v in enumerate(cats) for x in (F.lit(v), F.lit(i))]) if cats else None
        slot = F.element_at(m, F.col(c)) if m is not None else F.lit(None)
        parts.append(F.struct(F.lit(c).alias("source_column"), F.col(c).alias("value"), slot.cast("int").alias("slot")))
    return df.select(*KEYS, F.explode(F.array(*parts)).alias("o")).select(*KEYS, "o.*")


def one_hot_encode(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Category slot of eight categorical columns, categories fitted on training rows and written as state."""
    d = prepared(spark, data_dir, out_dir)
    cats = fit_categories(d.where(F.col("split") == "train"))
    state = spark.createDataFrame([(c, i, v) for c, vs in cats.items() for i, v in enumerate(vs)],
                                  "source_column string, slot int, value string")
    write_table(state, output_dir(spark, data_dir, "model/categories", out_dir))
    return one_hot_rows(d, cats)


def text_doc(df: DataFrame) -> F.Column:
    return F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in TEXT_COLUMNS])


def fit_feature_state(train: DataFrame, max_features: int = 100):
    """(vocabulary, categories) fitted on training rows."""
    docs = train.select(*KEYS, text_doc(train).alias("_doc"))
    tf = TF.term_counts(docs, KEYS, "_doc")
    vocab = TF.fit_vocabulary(tf, train.count(), max_features)
    return vocab, fit_categories(train)


def feature_names(vocab_terms: list[str], categories: dict) -> list[str]:
    names = [f"tfidf_{t}" for t in vocab_terms]
    for c, vs in categories.items():
        names += [f"{c}_{v}" for v in vs]
    return names + NUMERIC_FEATURES


def assemble(df: DataFrame, vocab: DataFrame, categories: dict) -> DataFrame:
    """(keys..., features): TF-IDF weights in term order, one-hot indicators, then the numeric features."""
    # Rows without a whole key have no term weights.
    keyed = F.when(F.expr(" AND ".join(f"{k} IS NOT NULL" for k in KEYS)), text_doc(df))
    d = TF.with_unit_vector(df.withColumn("_doc", keyed), "_doc", vocab, "_terms").drop("_doc")
    parts = [F.col("_terms")]
    for c, cats in categories.items():
        if cats:
            parts.append(F.array(*[F.when(F.col(c) == F.lit(v), 1.0).otherwise(0.0) for v in cats]))
    parts.append(F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC_FEATURES]))
    return d.select(*KEYS, F.concat(*parts).alias("features"), *[c for c in d.columns if c not in KEYS and c != "_terms"])


def feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """(rows with features, vocabulary, categories) for every application; state fitted on 'train' rows."""
    d = prepared(spark, data_dir, out_dir)
    vocab, cats = fit_feature_state(d.where(F.col("split") == "train"))
    vpath = output_dir(spark, data_dir, "model/fitted_vocabulary", out_dir)
    write_table(vocab, vpath)
    vocab = spark.read.parquet(vpath)
    fpath = output_dir(spark, data_dir, "model/features", out_dir)
    write_table(assemble(d, vocab, cats), fpath)
    return spark.read.parquet(fpath), vocab, cats


def assemble_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fixed-order feature vector per application; feature names and fitted state are written."""
    feats, vocab, cats = feature_table(spark, data_dir, out_dir)
    terms = [r["term"] for r in vocab.orderBy("index").collect()]
    names = spark.createDataFrame(list(enumerate(feature_names(terms, cats))), "position int, name string")
    write_table(names, output_dir(spark, data_dir, "model/feature_names", out_dir))
    write_table(vocab, output_dir(spark, data_dir, "model/vocabulary", out_dir))
    return feats.select(*KEYS, "features")


def _row_id() -> F.Column:
    return F.concat_ws(":", *[F.col(k).cast("string") for k in KEYS])


def _train_rows(spark, data_dir, out_dir=None) -> DataFrame:
    feats, _, _ = feature_table(spark, data_dir, out_dir)
    return feats.where(F.col("split") == "train").withColumn("id", _row_id())


def smote_oversample(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Training rows plus synthetic minority rows (SMOTE, 5 neighbours, seed 42) until classes balance."""
    tr = _train_rows(spark, data_dir, out_dir)
    return R.smote(tr, "id", "contratado", "features", k=k, seed=seed, order=KEYS)


def smote_approx_neighbours(spark: SparkSession, data_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Approximate five nearest minority neighbours of each minority training row (sorted projections)."""
    tr = _train_rows(spark, data_dir, out_dir)
    counts = {r[0]: r[1] for r in tr.groupBy("contratado").count().collect()}
    if not counts:
        return tr.sparkSession.createDataFrame([], "id string, rank int, neighbour_id string, distance double")
    minority = min(counts, key=lambda c: (counts[c], c))
    return approximate_knn(tr.where(F.col("contratado") == minority), "id", "features", k)


def edited_nearest_neighbours(spark: SparkSession, data_dir: str, k: int = 3, out_dir: str | None = None) -> DataFrame:
    """Training rows whose 3 nearest other rows (seven numeric match features) all share their class."""
    d = prepared(spark, data_dir, out_dir).where(F.col("split") == "train")
    d = d.withColumn("_v", F.array(*[F.col(c).cast("double") for c in NUMERIC_FEATURES])).withColumn("id", _row_id())
    kept = R.edited_nearest_neighbours(d, "id", "contratado", "_v", k=k, order=KEYS)
    return kept.select(*KEYS, "contratado")


def resample_train(df: DataFrame) -> DataFrame:
    """SMOTE then edited nearest neighbours on training rows (features column), ready for fitting."""
    rows = df.withColumn("id", _row_id()) if "id" not in df.columns else df
    over = written_once(R.smote(rows, "id", "contratado", "features"), "oversampled")
    return R.edited_nearest_neighbours(over, "id", "contratado", "features")


def _saved(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def with_pair_cosine(rows: DataFrame, pair_vocab: DataFrame) -> DataFrame:
    """Prepared rows with the CV/activities cosine taken in the space that ``pair_vocab`` was fitted on."""
    cosine = TF.apply_pair_cosine(rows.select(*KEYS, *PAIR_TEXTS), KEYS, *PAIR_TEXTS, pair_vocab)
    return rows.drop("match_cv_atividade").join(cosine.withColumnRenamed("cosine", "match_cv_atividade"), KEYS, "left")


def _model_path(spark, data_dir, out_dir):
    return output_dir(spark, data_dir, "model/hire_gbt", out_dir)


def train_hire_model(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_rounds: int = 300):
    """Fit the whole hire pipeline on training rows; save model, state and metrics. Returns (model, test scores)."""
    root = _model_path(spark, data_dir, out_dir)
    rows = prepared(spark, data_dir, out_dir)
    known = rows.where(F.col("split") == "train")
    fitted, cats = fit_feature_state(known)
    vocab = _saved(fitted, os.path.join(root, "vocabulary"))
    pair_vocab = _saved(TF.pair_cosine(known.select(*KEYS, *PAIR_TEXTS), KEYS, *PAIR_TEXTS)[1], os.path.join(root, "pair_vocabulary"))
    feats = written_once(assemble(with_pair_cosine(rows, pair_vocab), vocab, cats), "model-features")
    train = feats.where(F.col("split") == "train")
    rounds, curve = C.select_rounds(train.select(*KEYS, "contratado", "features"), KEYS, resample_train,
                                    max_rounds=max_rounds)
    model = C.fit(written_once(resample_train(train.select(*KEYS, "contratado", "features")), "model-train"), rounds)
    test = C.probability(model, feats.where(F.col("split") == "test").select(*KEYS, "contratado", "features"))
    test = test.select(*KEYS, "contratado", F.col("probability_1").alias("probability"),
                       (F.col("probability_1") > 0.5).cast("int").alias("predicted"))
    model.write().overwrite().save(os.path.join(root, "model"))
    terms = [r["term"] for r in vocab.orderBy("index").collect()]
    meta = {"categories": cats, "feature_names": feature_names(terms, cats), "rounds": rounds}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite").json(os.path.join(root, "meta"))
    cm = confusion_matrix(test, "contratado", "predicted")
    metrics = cm.select(F.lit("confusion").alias("kind"), F.concat_ws("_", "actual", "predicted").alias("name"),
                        F.col("n").cast("double").alias("value"))
    rep = classification_report(cm)
    for m in ("precision", "recall", "f1"):
        metrics = metrics.unionByName(rep.select(F.lit(m).alias("kind"), F.col("row").alias("name"), F.col(m).alias("value")))
    auc = roc_auc(test, "contratado", "probability").select(F.lit("auc").alias("kind"), F.lit("test").alias("name"),
                                                            F.col("auc").alias("value"))
    write_table(metrics.unionByName(auc), os.path.join(root, "metrics"))
    return model, test


def hire_model_training(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the hire classifier end to end and return test-set probabilities and predictions."""
    _, test = train_hire_model(spark, data_dir, out_dir)
    return test


def load_hire_model(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """(model, vocabulary, pair vocabulary, meta) saved by training; trains first when nothing is saved yet."""
    root = _model_path(spark, data_dir, out_dir)
    if not os.path.exists(os.path.join(root, "meta")) and not _exists(spark, os.path.join(root, "meta")):
        train_hire_model(spark, data_dir, out_dir)
    return _load_state(spark, root)


def _load_state(spark: SparkSession, root: str):
    model = GBTClassificationModel.load(os.path.join(root, "model"))
    vocab, pair_vocab = (spark.read.parquet(os.path.join(root, name)) for name in ("vocabulary", "pair_vocabulary"))
    return model, vocab, pair_vocab, json.loads(spark.read.json(os.path.join(root, "meta")).first()["meta"])


def _exists(spark, path):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def score_rows(rows: DataFrame, model, vocab: DataFrame, pair_vocab: DataFrame, meta: dict) -> DataFrame:
    """Hire probability and flag of prepared applications; each row's score depends on that row and the saved state alone."""
    feats = assemble(with_pair_cosine(rows, pair_vocab), vocab, meta["categories"])
    scored = C.probability(model, feats.select(*KEYS, "id_candidato", "features"))
    return scored.select(*KEYS, "id_candidato", F.col("probability_1").alias("probability"),
                         (F.col("probability_1") > 0.5).cast("int").alias("flag"))


def pending_application_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score pending applications with the saved model and state (no refit); the scored table is written."""
    state = load_hire_model(spark, data_dir, out_dir)
    scored = score_rows(prepared(spark, data_dir, out_dir).where(F.col("subset") == "pending"), *state)
    path = output_dir(spark, data_dir, "model/pending_scores", out_dir)
    write_table(scored, path)
    return spark.read.parquet(path)


def top_k_pending(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The ``k`` pending applications with the highest hire probability (ties by id_vaga, pos)."""
    s = pending_application_scoring(spark, data_dir, out_dir)
    top = s.orderBy(F.col("probability").desc(), "id_vaga", "pos").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("probability").desc(), "id_vaga", "pos")).cast("int")
                      .alias("rank"), "id_vaga", "pos", "id_candidato", "probability")


def persist_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pending-row scores from the model in memory and from a copy saved and loaded again, side by side.

    The model and its feature state are saved (with the run metrics written at
    training time), loaded back and used to score the same rows; the law is
    that both probabilities agree for every row.
    """
    model, vocab, pair_vocab, meta = load_hire_model(spark, data_dir, out_dir)
    copy = output_dir(spark, data_dir, "model/persist_check", out_dir)
    model.write().overwrite().save(os.path.join(copy, "model"))
    write_table(vocab, os.path.join(copy, "vocabulary"))
    write_table(pair_vocab, os.path.join(copy, "pair_vocabulary"))
    spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite").json(os.path.join(copy, "meta"))
    pending = prepared(spark, data_dir, out_dir).where(F.col("subset") == "pending")
    live = score_rows(pending, model, vocab, pair_vocab, meta)
    reloaded = score_rows(pending, *_load_state(spark, copy))
    return live.select(*KEYS, "probability").join(
        reloaded.select(*KEYS, F.col("probability").alias("probability_reloaded")), KEYS)


def train_classifier(spark: SparkSession, data_dir: str, rounds: int = 100, out_dir: str | None = None) -> DataFrame:
    """Fit the boosted trees with the reference settings on weighted training vectors; returns tree summary."""
    feats, _, _ = feature_table(spark, data_dir, out_dir)
    model = C.fit(feats.where(F.col("split") == "train"), rounds)
    rows = [(i + 1, float(w), t.depth, t.numNodes) for i, (t, w) in enumerate(zip(model.trees, model.treeWeights))]
    return spark.createDataFrame(rows, "tree int, weight double, depth int, nodes int")


def select_rounds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean cross-validated ROC AUC after each boosting round, with the chosen number of rounds marked."""
    feats, _, _ = feature_table(spark, data_dir, out_dir)
    train = feats.where(F.col("split") == "train").select(*KEYS, "contratado", "features")
    rounds, curve = C.select_rounds(train, KEYS, resample_train)
    return spark.createDataFrame([(r, auc, r == rounds) for r, auc in curve],
                                 "round int, mean_valid_auc double, chosen boolean")


def grid_search(spark: SparkSession, data_dir: str, trials: int | None = 6, out_dir: str | None = None) -> DataFrame:
    """Cross-validated AUC (3 folds) of classifier settings from the 7-parameter grid; best setting flagged."""
    feats, _, _ = feature_table(spark, data_dir, out_dir)
    train = feats.where(F.col("split") == "train").select(*KEYS, "contratado", "features").cache()
    settings = C.grid_settings(trials=trials)
    aucs = C.side_by_side(spark, lambda s: C.cv_auc(train, KEYS, s), settings)
    rows = [(json.dumps(s, sort_keys=True), auc) for s, auc in zip(settings, aucs, strict=True)]
    best = max((r for r in rows if r[1] is not None), key=lambda r: r[1], default=(None, None))
    return spark.createDataFrame([(p, a, p == best[0]) for p, a in rows], "params string, cv_auc double, best boolean")


def feature_importance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feature name and importance from the trained hire classifier."""
    model, _, _, meta = load_hire_model(spark, data_dir, out_dir)
    imp = model.featureImportances.toArray().tolist()
    names = meta["feature_names"]
    return spark.createDataFrame([(names[i] if i < len(names) else f"f{i}", float(v)) for i, v in enumerate(imp)],
                                 "feature string, importance double")
