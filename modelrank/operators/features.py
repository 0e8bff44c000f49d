"""Feature preparation: category codes, one-hot columns, scaling, selection, text.

Anything that learns from data (vocabularies, means, ranges) is a ``pyspark.ml``
stage, so it is fitted on the training side inside a pipeline and saved with the
model.  Functions here build those stages or apply them to whole tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    HashingTF,
    MinMaxScaler,
    Normalizer,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    Tokenizer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelrank.operators.joins import broadcast_if_small
from modelrank.operators.ranges import in_ranges


FEATURES = "features"
SCALED = "scaledFeatures"

# Algorithm hints that get min-max scaling then unit-length normalisation (network
# and nearest-neighbour models); every other hint gets standardisation.
RESCALE_HINTS = ("NeuralN", "K-N")


# ------------------------------------------------------------------ categories

def frequency_codes(df: DataFrame, col: str) -> DataFrame:
    """Vocabulary of ``col``: ``value, n, code`` with the most frequent value code 0,
    ties by value.  Nulls are ignored.  The counts are one partial aggregate and the
    ranking is distributed (:func:`rank_rows`), so no task holds the vocabulary."""
    counts = (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))
    return rank_rows(counts, [F.desc("n"), F.asc("value")]).select("value", "n", "code")


def index_label(df: DataFrame, label: str, output: str | None = None):
    """Fit a frequency-ordered ``StringIndexer`` for a string label.

    Returns ``(indexed DataFrame, fitted indexer)``; ``fitted.labels`` decodes codes
    back to strings (``IndexToString``).  Rows with a null label are dropped.
    """
    out = output or f"{label}_index"
    kept = df.where(F.col(label).isNotNull())
    model = StringIndexer(inputCol=label, outputCol=out, stringOrderType="frequencyDesc").fit(kept)
    return model.transform(kept), model


def decode_labels(df: DataFrame, indexer_model, codes: str = "prediction", output: str = "predicted_label") -> DataFrame:
    """Turn label codes (such as predictions) back into the strings they stand for."""
    from pyspark.ml.feature import IndexToString
    return IndexToString(inputCol=codes, outputCol=output, labels=list(indexer_model.labels)).transform(df)


def non_numeric_columns(df: DataFrame) -> list[str]:
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
               T.DecimalType, T.BooleanType)
    return [f.name for f in df.schema.fields if not isinstance(f.dataType, numeric)]


def rank_rows(df: DataFrame, order: Sequence, ranges: int | None = None, name: str = "code") -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` (rows must be
    distinct in the ordering columns), computed on the cluster.

    Rows are range-partitioned on the ordering (contiguous, balanced slices); per-range
    counts -- one row per range -- give each range its offset, and a row number inside
    each range adds the rest.  Nothing but the range counts reaches a single task.
    """
    ranged = in_ranges(df, order, ranges)
    offsets = (ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(
                   Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select("_range", "_offset"))
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    # One row per range: a small side of proven size.
    return (ranged.withColumn("_local", local).join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("double"))
            .drop("_range", "_local", "_offset"))


def sorted_value_codes(df: DataFrame, col: str, ranges: int | None = None) -> DataFrame:
    """``value, code``: each distinct non-null value of ``col`` with its 0-based position
    in ascending order, computed on the cluster (see :func:`rank_rows`), so columns
    with a value per row (timestamps, ids) are fine."""
    values = df.where(F.col(col).isNotNull()).select(F.col(col).alias("value")).distinct()
    return rank_rows(values, [F.asc("value")], ranges).select("value", "code")


def with_code(df: DataFrame, col: str, codes: DataFrame, output: str) -> DataFrame:
    """Add ``output``: the ``code`` that ``codes`` gives for the value in ``col``, null for nulls and unknown values.

    Codes of few values are sent to all executors, and ``df`` stays where it is.  Otherwise
    nulls are spread by a hash of their rows instead of meeting in one task.
    """
    spread = F.when(F.col(col).isNull(), F.pmod(F.xxhash64("*"), F.lit(1 << 20)) + 1).otherwise(0)
    codes = broadcast_if_small(codes.select(F.col("value").alias("_value"), F.col("code").alias(output), F.lit(0).cast("long").alias("_at")))
    rows = df.withColumn("_spread", spread)
    return rows.join(codes, (F.col(col) == F.col("_value")) & (F.col("_spread") == F.col("_at")), "left").drop("_value", "_at", "_spread")


def encode_categoricals(df: DataFrame) -> DataFrame:
    """Replace every non-numeric column, under its own name, by the 0-based position of
    its value among the column's sorted distinct non-null values (a double); nulls stay
    null.  Timestamps sort by time, strings by code point.
    """
    cats = non_numeric_columns(df)
    out = df
    for c in cats:
        out = with_code(out, c, sorted_value_codes(df, c), f"_c_{c}")
    return out.select(*[F.col(f"_c_{c}").alias(c) if c in cats else F.col(c) for c in df.columns])


def one_hot_vectors(df: DataFrame, col: str, output: str = "one_hot") -> DataFrame:
    """Append ``output``, a sparse vector with a 1 at the position of the value of ``col`` among its
    sorted distinct values.  A null row is all 0.

    For columns with too many values for a column each (:func:`one_hot`): a row holds one entry.
    """
    codes = sorted_value_codes(df, col)
    n = codes.count()
    # Nulls count as one more category, the last, which the encoder leaves out.
    encoder = OneHotEncoder(inputCol="_code", outputCol=output, dropLast=True).fit(df.sparkSession.createDataFrame([(float(n),)], "_code double"))
    return encoder.transform(with_code(df, col, codes, "_code").fillna(float(n), ["_code"])).drop("_code")


def one_hot_values(df: DataFrame, col: str) -> list[str]:
    """Sorted distinct non-null values of ``col``, each of which becomes a column."""
    return sorted(r[0] for r in df.where(F.col(col).isNotNull()).select(col).distinct().collect())


def one_hot(df: DataFrame, col: str, values: Sequence[str] | None = None) -> DataFrame:
    """Append one 0/1 integer column per distinct value of ``col``, named after it;
    no value is dropped.  A null row is 0 in every column."""
    values = list(values) if values is not None else one_hot_values(df, col)
    return df.select("*", *[F.when(F.col(col) == v, 1).otherwise(0).alias(v) for v in values])


# ------------------------------------------------------------------ scaling

def assembler(cols: Sequence[str], output: str = FEATURES) -> VectorAssembler:
    """Pack feature columns, in the given order, into one vector."""
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid="error")


def standard_scaler(input_col: str = FEATURES, output: str = SCALED) -> StandardScaler:
    """(x - mean) / sample std; a constant feature becomes 0.0."""
    return StandardScaler(inputCol=input_col, outputCol=output, withMean=True, withStd=True)


def prepare_stages(cols: Sequence[str], hint: str = "LogisticR", output: str = SCALED) -> list:
    """Assembler plus scaling chosen by the algorithm hint.

    ``NeuralN`` and ``K-N`` get min-max rescaling then unit-length normalisation
    (chained through an intermediate column); every other hint gets standardisation.
    """
    stages: list = [assembler(cols)]
    if hint in RESCALE_HINTS:
        stages += [MinMaxScaler(inputCol=FEATURES, outputCol="_minmax"),
                   Normalizer(inputCol="_minmax", outputCol=output, p=2.0)]
    else:
        stages.append(standard_scaler(FEATURES, output))
    return stages


def scaled_array(df: DataFrame, cols: Sequence[str], stages: list, id_col: str,
                 output: str) -> DataFrame:
    """Fit ``stages`` on ``df`` and return ``id_col`` with the last stage's vector as an
    array of doubles named ``output``."""
    model = Pipeline(stages=stages).fit(df)
    last = stages[-1].getOutputCol()
    return model.transform(df).select(id_col, vector_to_array(F.col(last)).alias(output))


def standardized(df: DataFrame, cols: Sequence[str], id_col: str, output: str = "scaled") -> DataFrame:
    return scaled_array(df, cols, [assembler(cols), standard_scaler()], id_col, output)


def minmax_scaled(df: DataFrame, cols: Sequence[str], id_col: str, output: str = "scaled") -> DataFrame:
    """Rescale each feature to [0, 1]; a constant feature becomes 0.5."""
    stages = [assembler(cols), MinMaxScaler(inputCol=FEATURES, outputCol=SCALED)]
    return scaled_array(df, cols, stages, id_col, output)


def l2_normalized(df: DataFrame, cols: Sequence[str], id_col: str, output: str = "normalized") -> DataFrame:
    """Each row's vector divided by its Euclidean norm; a zero vector stays zero.
    Row-local, so nothing is fitted and nothing is shuffled."""
    stages = [assembler(cols), Normalizer(inputCol=FEATURES, outputCol=SCALED, p=2.0)]
    return scaled_array(df, cols, stages, id_col, output)


def prepared(df: DataFrame, cols: Sequence[str], id_col: str, hint: str = "LogisticR",
             output: str = "features") -> DataFrame:
    return scaled_array(df, cols, prepare_stages(cols, hint), id_col, output)


# ------------------------------------------------------------------ selection

def anova_f(df: DataFrame, cols: Sequence[str], label: str) -> list[tuple[str, float]]:
    """One-way ANOVA F of each feature across label groups, from one grouped pass of
    counts, means and sample variances (k rows reach the driver, k = label values)."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.var_samp(x).alias(f"v{i}")]
    groups = df.groupBy(label).agg(*aggs).collect()
    k = len(groups)
    n_total = sum(g["n"] for g in groups)
    out = []
    for i, c in enumerate(cols):
        grand = sum(g["n"] * g[f"m{i}"] for g in groups) / n_total if n_total else 0.0
        ssb = sum(g["n"] * (g[f"m{i}"] - grand) ** 2 for g in groups)
        ssw = sum((g["n"] - 1) * g[f"v{i}"] for g in groups if g["n"] > 1)
        if k < 2 or n_total <= k:
            f = float("nan")
        elif ssw <= 0:
            f = float("inf") if ssb > 0 else float("nan")
        else:
            f = (ssb / (k - 1)) / (ssw / (n_total - k))
        out.append((c, f))
    return out


def select_by_anova(df: DataFrame, cols: Sequence[str], label: str,
                    keep: int | None = None) -> list[tuple[str, int, float]]:
    """Keep the ``keep`` (default half, at least one) features with the largest F,
    ties by column order.  Returns (feature, rank, F) for the kept features."""
    keep = max(1, len(cols) // 2 if keep is None else keep)
    scores = anova_f(df, cols, label)
    order = sorted(range(len(scores)),
                   key=lambda i: (-(scores[i][1] if scores[i][1] == scores[i][1] else float("-inf")), i))
    return [(scores[i][0], r + 1, scores[i][1]) for r, i in enumerate(order[:keep])]


def anova_selector(num_features: int, features_col: str = SCALED, label: str = "label",
                   output: str = "selectedFeatures"):
    """Pipeline stage keeping the ``num_features`` best continuous features by F test."""
    from pyspark.ml.feature import UnivariateFeatureSelector
    sel = UnivariateFeatureSelector(featuresCol=features_col, labelCol=label, outputCol=output,
                                    selectionMode="numTopFeatures")
    sel.setFeatureType("continuous").setLabelType("categorical").setSelectionThreshold(num_features)
    return sel


def chi_squared_of_presence(n_with: Column, positive_with: Column, n: int, positive: int) -> Column:
    """Chi-squared of a yes/no feature against a yes/no label, without continuity correction."""
    total = F.lit(0.0)
    for rows, share in ((n_with, positive_with), (n - n_with, positive - positive_with)):
        for column_total, observed in ((positive, share), (n - positive, rows - share)):
            expected = rows * F.lit(float(column_total)) / n
            total = total + F.when(expected > 0, (observed - expected) ** 2 / expected).otherwise(0.0)
    return total


def best_half(scored: DataFrame, score: str, name: str) -> DataFrame:
    """The half of the rows (at least one) with the largest ``score``, with their ``rank`` from 1.

    Scores are compared at 9 decimals, ties go by ``name``.
    """
    ranked = rank_rows(scored.withColumn("_score", F.round(score, 9)), [F.desc("_score"), F.asc(name)], name="_place")
    keep = max(1, ranked.count() // 2)
    return ranked.where(F.col("_place") < keep).withColumn("rank", (F.col("_place") + 1).cast("int")).drop("_score", "_place")


def select_categorical(df: DataFrame, label: str, columns: Sequence[str]) -> DataFrame:
    """The half of the categorical ``columns`` that depend most on ``label``: ``feature, chi_squared, rank``.

    Rows without a label are left out; a missing value is left out for its own column.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in columns]))
    cells = (df.where(F.col(label).isNotNull()).select(F.col(label).alias("_label"), pairs.alias("_p"))
             .select("_label", "_p.*").where("value is not null").groupBy("feature", "value", "_label").agg(F.count("*").alias("o")))
    by_value = cells.groupBy("feature", "value").agg(F.sum("o").alias("of_value"))
    by_label = cells.groupBy("feature", "_label").agg(F.sum("o").alias("of_label"))
    totals = cells.groupBy("feature").agg(F.sum("o").alias("n"))
    joined = cells.join(by_value, ["feature", "value"]).join(by_label, ["feature", "_label"]).join(totals, "feature")
    expected = F.col("of_value") * F.col("of_label") / F.col("n")
    # Cells without rows add what they expect; all cells together expect n.
    score = F.sum((F.col("o") - expected) ** 2 / expected - expected) + F.first("n")
    return best_half(joined.groupBy("feature").agg(score.alias("chi_squared")), "chi_squared", "feature")


# ------------------------------------------------------------------ text

def tokenizer(text: str = "text", output: str = "words") -> Tokenizer:
    """Lower-case and split at each white-space character (space, tab, newline,
    vertical tab, form feed, carriage return); leading and inner empty tokens are
    kept, trailing ones dropped."""
    return Tokenizer(inputCol=text, outputCol=output)


def hashing_tf(tokens: str = "words", output: str = "rawFeatures", buckets: int = 1 << 18) -> HashingTF:
    return HashingTF(inputCol=tokens, outputCol=output, numFeatures=buckets)


def tokenize(df: DataFrame, text: str = "text", output: str = "tokens") -> DataFrame:
    return tokenizer(text, output).transform(df.where(F.col(text).isNotNull()))


def term_counts(tokens_df: DataFrame, id_col: str, tokens: str = "tokens",
                buckets: int = 1 << 18) -> DataFrame:
    """Sparse hashed term counts in long form: ``id, term_index, count``.

    The entries of the sparse vectors that ``HashingTF`` makes, one row each.
    """
    hashed = hashing_tf(tokens, "_terms", buckets).transform(tokens_df)
    vector = F.unwrap_udt("_terms")
    return (hashed.select(id_col, F.explode(F.arrays_zip(vector["indices"].alias("i"), vector["values"].alias("v"))).alias("x"))
            .select(id_col, F.col("x.i").alias("term_index"), F.col("x.v").alias("count")))
