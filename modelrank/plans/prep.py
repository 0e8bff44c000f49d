"""Feature-preparation, split and scoring jobs over the labelled tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelrank.operators import features as FE
from modelrank.operators.dataset import drop_incomplete, split_bucket, with_side
from modelrank.operators.evaluation import accuracy, r2, roc_auc
from modelrank.sources.tables import read_table

COLLIDER_FEATURES = ["lepton_pt", "lepton_eta", "lepton_phi", "met", "met_phi", "jet1_pt", "jet1_eta",
                     "jet1_phi", "jet1_btag", "jet2_pt", "jet2_eta", "jet2_phi", "jet2_btag", "m_jj",
                     "m_jjj", "m_lv", "m_jlv", "m_bb", "m_wbb", "m_wwbb"]


def collider_features(df: DataFrame) -> list[str]:
    """Feature columns of the collision table: all but ``event_id`` and ``label``."""
    return [c for c in df.columns if c not in ("event_id", "label")]


def finite_collider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collision events with no null, NaN or infinity in any column."""
    return drop_incomplete(read_table(spark, data_dir, "collider_events"), finite=True)


def frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route code vocabulary of the segment table, most frequent route 0."""
    return FE.frequency_codes(read_table(spark, data_dir, "segment_trips"), "route_id")


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species coded by frequency (most frequent 0) for training."""
    flowers = read_table(spark, data_dir, "flower_specimens")
    indexed, _model = FE.index_label(flowers, "species", "species_index")
    return indexed.select("specimen_id", "species", "species_index")


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment table with every non-numeric column replaced by its sorted-order code."""
    return FE.encode_categoricals(read_table(spark, data_dir, "segment_trips"))


def one_hot_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment id and route plus one 0/1 column per distinct route value."""
    seg = read_table(spark, data_dir, "segment_trips").select("segment_id", "route_id")
    return FE.one_hot(seg, "route_id")


def standard_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = finite_collider(spark, data_dir)
    return FE.standardized(df, collider_features(df), "event_id", "scaled")


def minmax_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = finite_collider(spark, data_dir)
    return FE.minmax_scaled(df, collider_features(df), "event_id", "scaled")


def l2_normalized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = finite_collider(spark, data_dir)
    return FE.l2_normalized(df, collider_features(df), "event_id", "normalized")


def prepared_features(spark: SparkSession, data_dir: str, hint: str = "K-N") -> DataFrame:
    """Features prepared by algorithm hint (``K-N``: rescale, then unit length)."""
    df = finite_collider(spark, data_dir)
    return FE.prepared(df, collider_features(df), "event_id", hint, "features")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The half of the collision features with the largest ANOVA F against the label."""
    df = finite_collider(spark, data_dir)
    kept = FE.select_by_anova(df, collider_features(df), "label")
    return spark.createDataFrame(kept, "feature string, rank int, f_value double")


def tokenize_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of every rider note with text."""
    notes = read_table(spark, data_dir, "rider_notes")
    return FE.tokenize(notes, "text", "tokens").select("note_id", "tokens")


def note_term_hashes(spark: SparkSession, data_dir: str, buckets: int = 1 << 18) -> DataFrame:
    """Hashed term counts of every note, in long form."""
    tokens = FE.tokenize(read_table(spark, data_dir, "rider_notes"), "text", "tokens")
    return FE.term_counts(tokens, "note_id", "tokens", buckets)


def select_complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The half of all words whose presence in a note best tells complaints from other notes."""
    notes = read_table(spark, data_dir, "rider_notes").where("text is not null and label is not null")
    complaint = (F.col("label") == 1.0).cast("long")
    n, positive = notes.agg(F.count("*"), F.coalesce(F.sum(complaint), F.lit(0))).first()
    words = FE.tokenize(notes, "text", "tokens").select(complaint.alias("complaint"), F.explode(F.array_distinct("tokens")).alias("word"))
    counts = words.where("word <> ''").groupBy("word").agg(F.count("*").alias("n_notes"), F.sum("complaint").alias("n_complaints"))
    scored = counts.withColumn("chi_squared", FE.chi_squared_of_presence(F.col("n_notes"), F.col("n_complaints"), n, positive))
    return FE.best_half(scored, "chi_squared", "word").select("word", "rank", "n_notes", "n_complaints", "chi_squared")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side of every collision event: hash bucket of its id, test below 30."""
    events = read_table(spark, data_dir, "collider_events").select("event_id")
    return with_side(events, "event_id").select("event_id", "bucket", "side")


def accuracy_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-side accuracy of the fixed rule 'signal when m_wwbb < 1.0'."""
    ev = read_table(spark, data_dir, "collider_events")
    m = F.col("m_wwbb")
    rows = ev.where((split_bucket(ev, "event_id") < 30) & F.col("label").isNotNull()
                    & m.isNotNull() & ~F.isnan(m))
    pred = rows.select("label", F.when(m < 1.0, 1.0).otherwise(0.0).alias("prediction"))
    return accuracy(pred, "label", "prediction")


def r2_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-side R-squared of predicting each segment by its route's training mean.

    The per-route means are one aggregate over the training side (one row per route)
    joined to the test rows on the route.
    """
    seg = read_table(spark, data_dir, "segment_trips")
    y = F.col("travel_time_s")
    rows = seg.where(F.col("route_id").isNotNull() & y.isNotNull() & ~F.isnan(y))
    bucket = split_bucket(rows, "segment_id")
    means = rows.where(bucket >= 30).groupBy("route_id").agg(F.avg(y).alias("prediction"))
    test = rows.where(bucket < 30).select("route_id", "travel_time_s")
    return r2(test.join(means, "route_id"), "travel_time_s", "prediction")


def roc_auc_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of jet1_btag as a signal score."""
    ev = read_table(spark, data_dir, "collider_events")
    return roc_auc(ev, "jet1_btag", "label")
