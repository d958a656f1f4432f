"""Learned page tests: a decision tree for "is this page about the place", and topic clusters.

Features are per-page flags and counts computed in one partially aggregated
``groupBy('graph')`` over the page's own lines; the models are Spark MLlib
estimators, so training and scoring run distributed.  What the extraction
workflow tests (mentions the place, states vCard country "France") is among
the features, so the tree can fall back on it.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadsift.functions.place import has_postal_prefix, mentions_place, states_country
from quadsift.functions.terms import SpoParts, graph_of, has_graph, is_quad, triple_of
from quadsift.operators.lines import split_quads, split_triples
from quadsift.operators.materialize import require_checkpoint_dir
from quadsift.plans.places import latest_labels
from quadsift.plans.profile import COUNTRY_PREDICATES, LOCALITY_PREDICATES, POSTAL_PREDICATES

FOLDS = 5
SEED = 7


def _object_value(obj):
    """Lower-cased literal text of an object, without quotes, tags and surrounding spaces."""
    inner = F.regexp_extract(obj, r'(?s)^"(.*)"', 1)
    return F.lower(F.trim(inner))


def page_features(lines: DataFrame) -> DataFrame:
    """One row per page with a line: numeric features from the page's own statements only.

    The features read triples, never the page's IRI.  ``fixed_test`` is the
    extraction workflow's own test over whole lines, for comparison only.
    """
    keyed = lines.where(has_graph("line")).select(
        graph_of("line").alias("graph"), "line", F.coalesce(triple_of("line"), F.lit("")).alias("triple"), is_quad("line").alias("q"))
    spo = SpoParts("triple")
    parts = keyed.select("graph", "line", "triple", "q", spo.predicate.alias("p"), spo.object.alias("o"))
    value = _object_value(F.col("o"))
    flags = {
        "line_mentions": mentions_place("line"),
        "line_states": states_country("line"),
        "mention": mentions_place("triple"),
        "country": states_country("triple"),
        "kw_exact": F.col("triple").contains("Nantes"),
        "kw_any_case": F.lower("triple").contains("nantes"),
        "postal_44": has_postal_prefix("triple", ("44",)),
        "postal_44_loose": F.col("p").isin(*POSTAL_PREDICATES) & F.trim(F.regexp_extract("o", r'(?s)^"(.*)"', 1))
        .startswith("44"),
        "postal_441": F.col("p").isin(*POSTAL_PREDICATES) & F.trim(F.regexp_extract("o", r'(?s)^"(.*)"', 1))
        .startswith("441"),
        "locality_nantes": F.col("p").isin(*LOCALITY_PREDICATES) & value.contains("nantes"),
        "country_france": F.col("p").isin(*COUNTRY_PREDICATES) & value.isin("france", "fr"),
        "country_other": F.col("p").isin(*COUNTRY_PREDICATES) & ~value.isin("france", "fr"),
    }
    per_page = parts.groupBy("graph").agg(
        F.count(F.when(F.col("q"), F.lit(1))).cast("double").alias("n_quads"),
        *[F.max(F.coalesce(c, F.lit(False)).cast("double")).alias(name) for name, c in flags.items()])
    return per_page.withColumns({"both": F.col("mention") * F.col("country"),
                                 "fixed_test": F.col("line_mentions") * F.col("line_states")}) \
        .drop("line_mentions", "line_states")


FEATURES = ["n_quads", "mention", "country", "kw_exact", "kw_any_case", "postal_44", "postal_44_loose", "postal_441",
            "locality_nantes", "country_france", "country_other", "both"]


def _pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    # Hand labels are few and noisy: a shallow tree with at least ten pages
    # per leaf generalises better than a deep one.
    tree = DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=3,
                                  minInstancesPerNode=10, seed=SEED)
    return Pipeline(stages=[assembler, tree])


def place_page_classifier(lines: DataFrame, labels: DataFrame, model_dir: str | None = None,
                          report: dict | None = None) -> DataFrame:
    """``graph``, ``predicted`` for every page, from a decision tree learned on hand labels.

    Labelled pages get the prediction of a model trained without their fold
    (``FOLDS``-fold cross-fitting, each label spread evenly over the folds), so
    their accuracy is honest held-out accuracy; other pages use a model trained
    on all labels.  With ``model_dir`` the final model and its feature list are
    saved, with the held-out and fixed-test accuracy next to them;
    ``report`` (a dict) receives the same figures.
    """
    require_checkpoint_dir(lines.sparkSession)
    # One row per page, read by every fit and by the scoring.
    feats = page_features(lines).checkpoint()
    latest = latest_labels(labels).select("graph", F.col("about_place").cast("double").alias("label"))
    # Folds follow the features, not the page's name: labelled pages are few, one row each.
    order = Window.partitionBy("label").orderBy(*FEATURES, "graph")
    labelled = feats.join(latest, "graph").withColumn("fold", F.row_number().over(order) % FOLDS).checkpoint()
    held_out = []
    for k in range(FOLDS):
        train = labelled.where(F.col("fold") != k)
        test = labelled.where(F.col("fold") == k)
        if train.limit(1).count() == 0 or test.limit(1).count() == 0:
            continue
        model = _pipeline().fit(train)
        held_out.append(model.transform(test).select("graph", "label", "fixed_test",
                                                     F.col("prediction").alias("p")))
    full = _pipeline().fit(labelled)
    if model_dir:
        full.write().save(f"{model_dir.rstrip('/')}/model")
        lines.sparkSession.createDataFrame([(json.dumps(FEATURES),)], "features string") \
            .coalesce(1).write.text(f"{model_dir.rstrip('/')}/features")
    scored_all = full.transform(feats).select("graph", F.col("prediction").alias("p"))
    if held_out:
        oof = held_out[0]
        for h in held_out[1:]:
            oof = oof.unionByName(h)
        if report is not None or model_dir:
            row = oof.agg(F.avg((F.col("p") == F.col("label")).cast("double")).alias("acc"),
                          F.avg((F.col("fixed_test") == F.col("label")).cast("double")).alias("fixed"),
                          F.avg("label").alias("pos"), F.count(F.lit(1)).alias("n")).first()
            figures = {"held_out_accuracy": row["acc"], "fixed_test_accuracy": row["fixed"],
                       "majority_share": max(row["pos"], 1 - row["pos"]), "n_labelled": row["n"]}
            if report is not None:
                report.update(figures)
            if model_dir:
                lines.sparkSession.createDataFrame([(json.dumps(figures),)], "report string") \
                    .coalesce(1).write.text(f"{model_dir.rstrip('/')}/report")
        scored = scored_all.join(oof.select("graph", F.col("p").alias("p_oof")), "graph", "left") \
            .select("graph", F.coalesce("p_oof", "p").alias("p"))
    else:
        scored = scored_all
    return scored.select("graph", F.col("p").cast("int").alias("predicted"))


def load_place_classifier(model_dir: str) -> PipelineModel:
    return PipelineModel.load(f"{model_dir.rstrip('/')}/model")


# --- topics --------------------------------------------------------------------

TOPIC_BUCKETS = 32
TOPICS = 8


def page_topic_clusters(lines: DataFrame, k: int = TOPICS, buckets: int = TOPIC_BUCKETS,
                        seed: int = SEED) -> DataFrame:
    """``graph``, ``topic``: pages clustered by the vocabulary of their predicates.

    Each page becomes a fixed-width vector of predicate counts hashed into
    ``buckets`` slots (a pivot over known slot numbers, so no page's
    statements are gathered), L2-normalised, and clustered with k-means.
    """
    require_checkpoint_dir(lines.sparkSession)
    preds = split_triples(split_quads(lines), "graph", terms=("predicate",)) \
        .select("graph", F.pmod(F.xxhash64("predicate"), F.lit(buckets)).alias("b"))
    # One row per page, read by every round of the clustering and by the scoring.
    hist = preds.groupBy("graph").pivot("b", list(range(buckets))).count().na.fill(0).checkpoint()
    cols = [str(i) for i in range(buckets)]
    assembler = VectorAssembler(inputCols=cols, outputCol="raw")
    norm = Normalizer(inputCol="raw", outputCol="features", p=2.0)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="topic")
    model = Pipeline(stages=[assembler, norm, kmeans]).fit(hist)
    return model.transform(hist).select("graph", F.col("topic").cast("int").alias("topic"))
