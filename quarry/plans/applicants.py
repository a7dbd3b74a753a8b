"""Loan-response modelling: pair, clean, encode, cross-validate, score.

Applicant rows pair with the target on the same line (``row_no``) before any
filter. Cleaning fills missing card counts, drops incomplete rows and applies
seventeen validity rules, sending failures to a quarantine with the first
rule broken. Categorical codes become one slot per level in ascending level
order; the fitted Spark ML pipeline produces the sparse vectors, so features,
model and reports all come from the same encoding. Grid points are compared, and
the best is fitted, by the same passes over sparse blocks of rows. Folds are a hash of
``row_no``, so they do not depend on partitioning or the grid point.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.cumulative import running_totals
from quarry.operators.sparse_rows import SparseRows, StandardRows
from quarry.plans.layouts import replace_table
from quarry.session import ensure_checkpoint_dir, fresh_path, ship_package
from quarry.sources.tables import (APPLICANT_COLUMNS, APPLICANTS_SCHEMA, TARGETS_SCHEMA, Tables,
                                   check_schema)

COLUMNS = tuple(n for n, _ in APPLICANT_COLUMNS)
NUMERIC = ("age", "num_children", "num_dependents", "personal_income", "num_cars", "last_loan_amount",
           "loan_term", "down_payment", "months_at_residence", "months_at_job", "num_loans",
           "num_closed_loans", "num_payments", "num_payment_delays", "max_delay_order",
           "avg_delayed_payment_usd", "max_delayed_payment_usd", "num_utilized_cards")
CATEGORICAL = tuple(c for c in COLUMNS if c not in NUMERIC)

# Model search space: elastic-net mixing x iterations x regularisation, 10 folds.
ELASTIC_NET = (0.0, 0.03, 0.1, 0.5, 0.9, 1.0)
MAX_ITER = (10, 20, 50, 100, 200)
REG_PARAM = (0.3, 0.1, 0.01)
FOLDS = 10
ARRIVED = 1e-9  # largest change of a scaled weight in an iteration that changes nothing but rounding


def pair_targets(applicants: DataFrame, targets: DataFrame) -> DataFrame:
    """Applicants joined to the target on the same line; lines without a target drop."""
    check_schema(applicants, APPLICANTS_SCHEMA, "applicants")
    check_schema(targets, TARGETS_SCHEMA, "targets")
    return applicants.join(targets, "row_no", "inner").select("row_no", *COLUMNS, "target")


def number_lines(df: DataFrame, name: str = "row_no") -> DataFrame:
    """Zero-based line numbers for rows read from text files, in file order.

    Rows are numbered within each file split straight after the scan, then
    shifted by the row counts of the earlier splits (one row per split reaches
    the offset step). Use it before any filter, on a frame fresh from a reader.
    """
    meta = df.select("*", F.col("_metadata.file_path").alias("_f"),
                     F.col("_metadata.file_block_start").alias("_b"),
                     F.monotonically_increasing_id().alias("_m"))
    w = Window.partitionBy("_f", "_b").orderBy("_m")
    local = meta.withColumn("_i", F.row_number().over(w) - 1)
    sizes = meta.groupBy("_f", "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_f", "_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_f", "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_o"))
    out = local.join(F.broadcast(offsets), ["_f", "_b"])
    return out.select(*df.columns, (F.col("_i") + F.col("_o")).cast("bigint").alias(name))


def pair_files(spark: SparkSession, applicants_path: str, targets_path: str) -> DataFrame:
    """Pair raw applicant and target files (``;``-separated, ``NaN`` for NULL) line by line.

    Each file is numbered by line position straight after the scan, before any
    filter, then the two are joined on that number; the target file may be
    shorter, and applicants past its end have no pair.
    """
    from quarry.sources.tables import APPLICANT_FILE_SCHEMA, TARGET_FILE_SCHEMA

    def numbered(path, schema):  # raw lines are numbered before they are parsed, as the CSV reader skips blank ones
        ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
        parsed = F.from_csv("value", ddl, {"sep": ";", "nullValue": "NaN"})
        return number_lines(spark.read.text(path)).select("row_no", parsed.alias("row")).select("row_no", "row.*")

    applicants = numbered(applicants_path, APPLICANT_FILE_SCHEMA)
    targets = numbered(targets_path, TARGET_FILE_SCHEMA)
    return pair_targets(applicants.select("row_no", *COLUMNS), targets.select("row_no", "target"))


def load_applicant_files(spark: SparkSession, applicants_path: str, targets_path: str, table: str) -> DataFrame:
    """Replace ``table`` by the paired lines of the raw files, numbered from 1; no row is filtered."""
    paired = pair_files(spark, applicants_path, targets_path)
    replace_table(paired.select((F.col("row_no") + 1).alias("line_no"), *COLUMNS, "target"), table)
    return spark.table(table)


def complete_cases(paired: DataFrame) -> DataFrame:
    """Missing card counts become 0; then rows with any NULL (target included) drop."""
    return paired.na.fill(0, subset=["num_utilized_cards"]).na.drop(how="any")


def validity_rules() -> list[tuple[str, Column]]:
    """The seventeen range and cross-column rules, in column order."""
    c = F.col

    def nonneg(name):
        return (f"{name}_non_negative", c(name) >= 0)

    return [
        ("age_at_least_21", c("age") >= 21),
        nonneg("num_children"),
        nonneg("num_dependents"),
        nonneg("personal_income"),
        nonneg("last_loan_amount"),
        ("loan_term_positive", c("loan_term") > 0),
        nonneg("down_payment"),
        ("months_at_residence_in_age", (c("months_at_residence") >= 0) & (c("months_at_residence") <= c("age") * 12)),
        ("months_at_job_in_working_age",
         (c("months_at_job") >= 0) & (c("months_at_job") <= (c("age") - 16) * 12)),
        nonneg("num_loans"),
        ("closed_loans_within_loans", (c("num_closed_loans") >= 0) & (c("num_closed_loans") <= c("num_loans"))),
        nonneg("num_payments"),
        ("payment_delays_within_payments",
         (c("num_payment_delays") >= 0) & (c("num_payment_delays") <= c("num_payments"))),
        nonneg("max_delay_order"),
        nonneg("avg_delayed_payment_usd"),
        ("max_delayed_payment_at_least_average",
         (c("max_delayed_payment_usd") >= 0) & (c("max_delayed_payment_usd") >= c("avg_delayed_payment_usd"))),
        nonneg("num_utilized_cards"),
    ]


def first_failed_rule() -> Column:
    rules = validity_rules()
    chain = F.when(~rules[0][1], F.lit(rules[0][0]))
    for name, cond in rules[1:]:
        chain = chain.when(~cond, F.lit(name))
    return chain


def valid_rows(complete: DataFrame) -> DataFrame:
    cond = reduce(lambda a, b: a & b, [r for _, r in validity_rules()])
    return complete.where(cond)


def quarantine_rows(complete: DataFrame) -> DataFrame:
    """Complete rows that break a rule, with the first rule they break."""
    return complete.withColumn("failed_rule", first_failed_rule()).where(F.col("failed_rule").isNotNull())


def clean_applicants(applicants: DataFrame, targets: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    complete = complete_cases(pair_targets(applicants, targets))
    if quarantine_path:
        quarantine_rows(complete).write.mode("overwrite").parquet(quarantine_path)
    return valid_rows(complete)


def categorical_levels(clean: DataFrame) -> DataFrame:
    """(column_name, level, level_index): distinct levels per column, numbered ascending."""
    long = clean.unpivot("row_no", list(CATEGORICAL), "column_name", "level").select("column_name", "level")
    levels = long.distinct()
    w = Window.partitionBy("column_name").orderBy("level")
    return levels.select("column_name", F.col("level").cast("int"),
                         (F.dense_rank().over(w) - 1).cast("int").alias("level_index"))


def _sortable_key(column: str) -> Column:
    # Shift to non-negative and pad, so text order equals the codes' numeric order.
    return F.lpad((F.col(column).cast("bigint") + F.lit(2 ** 31)).cast("string"), 10, "0")


def feature_pipeline() -> Pipeline:
    """Index and one-hot every categorical column, then assemble all 50 in table order."""
    keyed = [f"{c}__key" for c in CATEGORICAL]
    index = StringIndexer(inputCols=keyed, outputCols=[f"{c}__idx" for c in CATEGORICAL],
                          stringOrderType="alphabetAsc")
    onehot = OneHotEncoder(inputCols=[f"{c}__idx" for c in CATEGORICAL],
                           outputCols=[f"{c}__vec" for c in CATEGORICAL], dropLast=False)
    inputs = [c if c in NUMERIC else f"{c}__vec" for c in COLUMNS]
    assemble = VectorAssembler(inputCols=inputs, outputCol="features")
    return Pipeline(stages=[index, onehot, assemble])


def _with_keys(clean: DataFrame) -> DataFrame:
    return clean.select("*", *[_sortable_key(c).alias(f"{c}__key") for c in CATEGORICAL],
                        F.col("target").cast("double").alias("label"),
                        F.pmod(F.xxhash64("row_no"), F.lit(FOLDS)).cast("int").alias("fold"))


def encode(clean: DataFrame) -> tuple[PipelineModel, DataFrame]:
    keyed = _with_keys(clean)
    model = feature_pipeline().fit(keyed)
    return model, model.transform(keyed).select("row_no", "target", "label", "fold", "features")


def applicant_features(encoded: DataFrame) -> DataFrame:
    """(row_no, label, slot, value) for each non-zero slot of each encoded row (from the vectors)."""
    arr = encoded.select("row_no", "label", F.posexplode(vector_to_array("features")).alias("slot", "value"))
    return arr.where(F.col("value") != 0).select("row_no", "label", F.col("slot").cast("int"), "value")


def slot_layout(levels: DataFrame) -> DataFrame:
    """(column_name, offset, is_numeric): first slot of each of the 50 columns in table order.

    One row per column, so the running offset is a window over 50 rows.
    """
    spark = levels.sparkSession
    cols = spark.createDataFrame([(c, i, c in NUMERIC) for i, c in enumerate(COLUMNS)],
                                 "column_name string, pos int, is_numeric boolean")
    widths = levels.groupBy("column_name").agg(F.count(F.lit(1)).alias("levels"))
    sized = cols.join(F.broadcast(widths), "column_name", "left").select(
        "column_name", "pos", "is_numeric",
        F.when(F.col("is_numeric"), F.lit(1)).otherwise(F.coalesce(F.col("levels"), F.lit(0))).alias("width"))
    before = Window.orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    return sized.select("column_name", F.coalesce(F.sum("width").over(before), F.lit(0)).alias("offset"),
                        "is_numeric")


def applicant_features_long(clean: DataFrame) -> DataFrame:
    """The same slots built sparse: one row per applicant and non-zero column.

    Columns are unpivoted to (row_no, column, value); numeric values keep
    their column's slot, categorical codes look up their level index; only
    the small level and layout tables are broadcast, so wide one-hot columns
    never materialise as dense vectors.
    """
    levels = categorical_levels(clean)
    layout = slot_layout(levels)
    long = clean.select("row_no", F.col("target").cast("double").alias("label"),
                        *[F.col(c).cast("double").alias(c) for c in COLUMNS]).unpivot(
        ["row_no", "label"], list(COLUMNS), "column_name", "v")
    placed = long.join(F.broadcast(layout), "column_name")
    lv = sized_levels(levels)
    joined = placed.join(lv, (placed.column_name == lv.l_column) & (placed.v == lv.l_level)
                         & ~placed.is_numeric, "left")
    slot = F.when(F.col("is_numeric"), F.col("offset")).otherwise(F.col("offset") + F.col("level_index"))
    value = F.when(F.col("is_numeric"), F.col("v")).otherwise(F.lit(1.0))
    return (joined.select("row_no", "label", slot.cast("int").alias("slot"), value.alias("value"))
            .where(F.col("value") != 0))


def sized_levels(levels: DataFrame) -> DataFrame:
        return levels.select(F.col("column_name").alias("l_column"),
                                         F.col("level").cast("double").alias("l_level"), "level_index")


def grid(elastic_net=ELASTIC_NET, max_iter=MAX_ITER, reg_param=REG_PARAM) -> list[tuple[float, int, float]]:
    return list(itertools.product(elastic_net, max_iter, reg_param))


def _evaluator(raw: str = "rawPrediction") -> BinaryClassificationEvaluator:
    # numBins=0 keeps every distinct score, so the area is exact rather than binned.
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol=raw,
                                         metricName="areaUnderROC", numBins=0)


def _sums(x, y, folds, weights, offsets, left_out, logistic: bool) -> np.ndarray:
    """Slopes of all paths (columns) over these rows, those of the offsets last. A path leaves out one fold."""
    found = x @ weights
    found += offsets
    if logistic:  # in place, as there are as many cells as rows times paths
        with np.errstate(over="ignore"):  # 1 / (1 + infinity) is 0
            np.exp(np.negative(found, out=found), out=found)
        found += 1
        np.reciprocal(found, out=found)
        found -= y[:, None]
    found[folds[:, None] == left_out] = 0
    return np.vstack([x.T @ found, found.sum(axis=0)])


def elastic_net_paths(total, n, mean, deviation, left_out, elastic_net, reg, stops: list[int]):
    """Logistic regressions by accelerated proximal gradient; (stop, weights, intercepts) at each iteration count.

    Each column is a path, and ``total`` gives the ``_sums`` of all of them over
    all rows. Features are scaled to unit deviation, and the penalty acts on the
    scaled weights. Every tenth iteration looks for paths that no longer move; they have
    arrived, and take no part in later sums.
    """
    scale = np.divide(1, deviation, out=np.zeros_like(deviation), where=deviation > 0)

    def plain(w, at=slice(None)):
        weights = w[:-1] * scale[:, at]
        return weights, w[-1] - (mean[:, at] * weights).sum(axis=0)

    def slopes(w, logistic, at=slice(None)):
        found = total(*plain(w, at), left_out[at], logistic)
        return np.vstack([scale[:, at] * (found[:-1] - mean[:, at] * found[-1]), found[-1:]])

    # The largest curvature sets the step. It depends on the rows alone, so one path for each left-out fold finds it.
    _, firsts, same = np.unique(left_out, return_index=True, return_inverse=True)
    v = np.ones((len(mean) + 1, len(firsts)))
    for _ in range(20):
        v = slopes(v, False, firsts)
        v /= np.maximum(np.linalg.norm(v, axis=0), 1e-300)
    curvature = (v * slopes(v, False, firsts)).sum(axis=0)[same]
    step = 1 / (1.05 * curvature / (4 * n) + reg * (1 - elastic_net) + 1e-12)
    penalised = np.append(np.ones(len(mean)), 0)[:, None]
    ridge, lasso = np.broadcast_to(reg * (1 - elastic_net), len(n)), np.broadcast_to(reg * elastic_net, len(n))
    w, ahead = np.zeros((2, len(mean) + 1, len(n)))
    moving, pace = np.arange(len(n)), 1.0
    for i in range(1, max(stops) + 1):
        if len(moving):
            was, start = w[:, moving], ahead[:, moving]
            moved = start - step[moving] * (slopes(start, True, moving) / n[moving] + ridge[moving] * penalised * start)
            new = np.sign(moved) * np.maximum(np.abs(moved) - step[moving] * lasso[moving] * penalised, 0)
            next_pace = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
            w[:, moving], ahead[:, moving], pace = new, new + (pace - 1) / next_pace * (new - was), next_pace
            if i % 10 == 0:
                moving = moving[np.maximum(np.abs(new - was), np.abs(new - start)).max(axis=0) > ARRIVED]
        if i in stops:
            yield i, *plain(w)


def elastic_net_path(x: np.ndarray, y: np.ndarray, elastic_net: float, reg: float, stops: list[int]):
    """One path of ``elastic_net_paths`` on rows in memory."""
    folds, deviation = np.zeros(len(x)), x.std(axis=0, ddof=1) if len(x) > 1 else np.zeros(x.shape[1])
    for stop, weights, offsets in elastic_net_paths(lambda *at: _sums(x, y, folds, *at), np.array([len(x)]), x.mean(axis=0)[:, None],
                                                    deviation[:, None], np.array([-1]), elastic_net, reg, stops):
        yield stop, weights[:, 0], offsets[0]


def _block(vectors: pa.StructArray) -> SparseRows:
    """The rows of an Arrow column of feature vectors, which are sparse or dense each."""
    kind, size, indices, values = vectors.flatten()
    starts = values.offsets.to_numpy() - values.offsets[0].as_py()
    lengths, sparse = np.diff(starts), kind.to_numpy() == 0
    slots = np.arange(starts[-1]) - np.repeat(starts[:-1], lengths)  # a dense vector has a value for each slot
    slots[np.repeat(sparse, lengths)] = indices.flatten().to_numpy()
    return SparseRows(starts, slots, values.flatten().to_numpy(), size[0].as_py() if sparse[:1].any() else int(lengths[:1].sum()))


def _packed(batches):
    for batch in batches:
        if len(batch):
            x = _block(batch.column(0))
            arrays = [np.asarray(a, float) for a in (x.starts, x.slots, x.values, *batch.columns[1:])]
            yield pa.record_batch([pa.array([x.width], pa.int32()), *[pa.array([a.tobytes()], pa.binary()) for a in arrays]],
                                  ["width", "starts", "slots", "vals", "y", "folds"])


def _unpacked(row) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    starts, slots, values, y, folds = (np.frombuffer(row[i]) for i in range(1, 6))
    return SparseRows(starts.astype(np.int64), slots.astype(np.int64), values, row["width"]), y, folds


def _moments(x: SparseRows, folds, center) -> np.ndarray:
    """For each fold, the number of rows, the sums of the features and their squared distances from ``center``."""
    of = (folds[:, None] == np.arange(FOLDS)).astype(float)
    zeros = of.sum(axis=0) - x.valued(np.ones(len(x.values))).T @ of
    squares = x.valued((x.values - center[x.slots]) ** 2).T @ of + zeros * center[:, None] ** 2
    return np.vstack([of.sum(axis=0), x.T @ of, squares]).T


def _held_out_scores(batches, weights, left_out):
    for batch in batches:
        if len(batch):
            y, folds = (c.to_numpy() for c in batch.columns[1:])
            scores = (_block(batch.column(0)) @ weights).round(12)  # sums that differ by rounding alone are ties
            row, path = np.nonzero(folds[:, None] == left_out)
            yield pa.record_batch([pa.array(path, pa.int32()), pa.array(scores[row, path]), pa.array(y[row])], ["path", "score", "label"])


def _won(batches):
    """Counts of each path in a run of ascending scores, and how often a positive row is above a negative one."""
    for batch in batches:
        frame = batch.to_pandas()
        before = frame.groupby("path")["neg"].cumsum() - frame["neg"] / 2
        frame["won"] = frame["pos"] * before
        found = frame.groupby("path", as_index=False).agg(score=("score", "min"), pos=("pos", "sum"), neg=("neg", "sum"), won=("won", "sum"))
        yield pa.RecordBatch.from_pandas(found.astype({"path": "int32", "won": float}), preserve_index=False)


def _areas(scored: DataFrame, paths: int) -> np.ndarray:
    """Exact area under the ROC curve of each path, NaN if a label is missing."""
    runs = (scored.groupBy("path", "score").agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg"))
            .repartitionByRange("path", "score").sortWithinPartitions("path", "score")
            .mapInArrow(_won, "path int, score double, pos long, neg long, won double").collect())
    pos, neg, won = np.zeros((3, paths))
    for run in sorted(runs, key=lambda r: (r.path, r.score)):
        won[run.path] += run.won + run.pos * neg[run.path]
        pos[run.path] += run.pos
        neg[run.path] += run.neg
    return np.divide(won, pos * neg, out=np.full(paths, np.nan), where=pos * neg > 0)


@dataclass
class LogisticModel:
    """Coefficients for features as they stand, in slot order."""

    coefficients: np.ndarray
    intercept: float

    def probability(self, features: str) -> Column:
        """The chance of response for a column of feature vectors."""
        def scored(vectors: pa.Array) -> pa.Array:
            x = _block(vectors)
            # Entries are added one by one, so equal rows have equal sums wherever they stand.
            return pa.array(self.intercept + np.bincount(x.owners(), x.values * self.coefficients[x.slots], len(x)))

        return 1 / (1 + F.exp(-F.arrow_udf(scored, "double")(features)))


@dataclass
class CrossValidated:
    avgMetrics: list[float]
    bestModel: LogisticModel


def cross_validate(encoded: DataFrame, points: list[tuple[float, int, float]]) -> CrossValidated:
    """Mean area under the ROC curve of every grid point over all rows, and a model fitted with the best.

    Iteration limits are stops on one path, so there is a path for each penalty
    and fold. Rows stay in their tasks, as sparse blocks: each iteration of all paths is one pass
    over them, of which only the summed slopes reach the driver. Each penalty also has a path
    that leaves out no fold; the model is that of the best point.
    """
    ship_package(encoded.sparkSession)
    rows = encoded.select("features", F.col("label").cast("double").alias("y"), F.col("fold").cast("int").alias("fold"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    blocks = rows.mapInArrow(_packed, "width int, starts binary, slots binary, vals binary, y binary, folds binary").rdd.map(_unpacked)
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    depth = 1 if blocks.getNumPartitions() <= 64 else 2

    def summed(of, over=blocks):
        return over.map(of).treeReduce(np.add, depth)

    first = summed(lambda b: _moments(b[0], b[2], np.zeros(b[0].width))).sum(axis=0)
    width = len(first) // 2
    center = first[1:width + 1] / first[0]
    moments = summed(lambda b: _moments(b[0], b[2], center))
    spread = np.sqrt(moments.sum(axis=0)[width + 1:] / first[0])
    scale = np.divide(1, spread, out=np.zeros(width), where=spread > 1e-5 * np.abs(center))
    standard = blocks.map(lambda b: (StandardRows(b[0], center, scale), *b[1:])).persist(StorageLevel.MEMORY_AND_DISK)

    def fitted(elastic_net, reg, left_out, stops):
        """(stop, weights, intercepts) of a path for each penalty and left-out fold; -1 leaves out none."""
        kept = (moments.sum(axis=0) - np.where(left_out[:, None] < 0, 0, moments[left_out])).T
        n, mean, square = kept[0], kept[1:width + 1] / kept[0], kept[width + 1:] / kept[0]
        shift = (mean - center[:, None]) ** 2
        variance = square - shift
        variance[variance <= 1e-10 * (shift + center[:, None] ** 2)] = 0  # a constant feature, but for rounding
        deviation = np.sqrt(variance * n / np.maximum(n - 1, 1))
        paths = elastic_net_paths(lambda *at: summed(lambda b: _sums(*b, *at), standard), n, (mean - center[:, None]) * scale[:, None],
                                  deviation * scale[:, None], left_out, elastic_net, reg, stops)
        for stop, weights, offsets in paths:  # for standard rows; these are for the features as they stand
            weights = weights * scale[:, None]
            yield stop, weights, offsets - center @ weights

    penalties = sorted({(float(en), float(reg)) for en, _, reg in points})
    used = [f for f in range(FOLDS) if 0 < moments[f, 0] < first[0]]
    elastic_net, reg, left_out = (np.array(c) for c in zip(*[(*p, fold) for fold in [*used, -1] for p in penalties]))
    held_out = len(penalties) * len(used)  # paths that leave out a fold come first
    areas, models = {}, {}
    for stop, weights, offsets in fitted(elastic_net, reg, left_out, sorted({it for _, it, _ in points})):
        scored = rows.mapInArrow(lambda b, w=weights[:, :held_out]: _held_out_scores(b, w, left_out[:held_out]), "path int, score double, label double")
        found = _areas(scored, held_out).reshape(len(used), len(penalties)).T if used else np.full((len(penalties), 1), np.nan)
        areas |= {(en, stop, reg): float(np.nanmean(a)) for (en, reg), a in zip(penalties, found) if not np.isnan(a).all()}
        models |= {(en, stop, reg): LogisticModel(weights[:, held_out + i].copy(), float(offsets[held_out + i])) for i, (en, reg) in enumerate(penalties)}
    means = [areas.get((float(en), it, float(reg)), 0.5) for en, it, reg in points]
    en, it, reg = points[max(range(len(points)), key=lambda i: (means[i], -i))]
    standard.unpersist()
    blocks.unpersist()
    rows.unpersist()
    return CrossValidated(means, models[float(en), it, float(reg)])


def score_applicants(encoder: PipelineModel, model: LogisticModel, clean: DataFrame) -> DataFrame:
    """(row_no, probability) of valid rows; levels unknown to the encoder set no slot."""
    ship_package(clean.sparkSession)
    index, onehot, assemble = encoder.copy().stages
    indexed = index.setHandleInvalid("keep").transform(_with_keys(clean))
    # Unknown levels get one index more than the encoder was fitted with; their slot is the one it drops.
    indexed = indexed.withColumns({f"{c}__idx": F.col(f"{c}__idx").alias(f"{c}__idx", metadata={}) for c in CATEGORICAL})
    vectors = onehot.setHandleInvalid("keep").setDropLast(True).transform(indexed)
    return assemble.transform(vectors).select("row_no", model.probability("features").alias("probability"))


class ResponseModel:
    """A fitted response model and the frames derived from it."""

    def __init__(self, encoded: DataFrame, points, cv_model, encoder: PipelineModel | None = None):
        self.encoder = encoder
        self.encoded = encoded
        self.points = points
        self.cv_model = cv_model
        self.model = cv_model.bestModel
        self.scores = encoded.select("row_no", "target", self.model.probability("features").alias("probability"))

    def score(self, clean: DataFrame) -> DataFrame:
        """(row_no, probability) of valid rows that took no part in the fit."""
        return score_applicants(self.encoder, self.model, clean)

    def grid_table(self) -> DataFrame:
        spark = self.encoded.sparkSession
        rows = [(float(en), int(it), float(reg), float(m))
                for (en, it, reg), m in zip(self.points, self.cv_model.avgMetrics)]
        return spark.createDataFrame(rows, "elastic_net double, max_iter int, reg_param double, cv_auc double")

    def summary(self) -> DataFrame:
        best = max(range(len(self.points)), key=lambda i: (self.cv_model.avgMetrics[i], -i))
        en, it, reg = self.points[best]
        train_auc = _evaluator("probability").evaluate(
            self.scores.select(F.col("target").cast("double").alias("label"), "probability"))
        spark = self.encoded.sparkSession
        rows_used = self.encoded.select(F.count(F.lit(1))).scalar()
        row = spark.createDataFrame([(float(en), int(it), float(reg), float(self.cv_model.avgMetrics[best]),
                                      float(train_auc))],
                                    "elastic_net double, max_iter int, reg_param double, cv_auc double, "
                                    "train_auc double")
        return row.withColumn("rows_used", rows_used)

    def factors(self, levels: DataFrame) -> DataFrame:
        """(slot, column_name, level, coefficient): what each trait adds to the log-odds; slot -1 is the intercept.

        ``levels`` are the ``categorical_levels`` of the rows that the model was fitted on.
        """
        layout = slot_layout(levels).select(F.col("column_name").alias("name"), "offset", "is_numeric")
        slots = layout.join(levels, (F.col("name") == F.col("column_name")) & ~F.col("is_numeric"), "left").filter(
            F.col("is_numeric") | F.col("level").isNotNull()).select(
            (F.col("offset") + F.coalesce("level_index", F.lit(0))).cast("int").alias("slot"), F.col("name").alias("column_name"), "level")
        intercept = levels.sparkSession.createDataFrame([(-1, "intercept", None, self.model.intercept)],
                                                        "slot int, column_name string, level int, coefficient double")
        return slots.withColumn("coefficient", F.get(F.lit(self.model.coefficients), F.col("slot"))).union(intercept)

    def save(self, path: str) -> None:
        """Keep the encoder and the coefficients, which is all that scoring needs."""
        rows = [(i, float(c)) for i, c in enumerate([self.model.intercept, *self.model.coefficients], -1)]
        self.encoded.sparkSession.createDataFrame(rows, "slot int, coefficient double").write.parquet(f"{path}/coefficients")
        self.encoder.write().save(f"{path}/encoder")


def saved_response_scores(spark: SparkSession, path: str, applicants: DataFrame) -> DataFrame:
    """(row_no, probability) of valid applicants under the model that ``ResponseModel.save`` wrote to ``path``."""
    weights = np.array([r.coefficient for r in sorted(spark.read.parquet(f"{path}/coefficients").collect())])
    return score_applicants(PipelineModel.load(f"{path}/encoder"), LogisticModel(weights[1:], float(weights[0])), applicants)


def roc_points(scores: DataFrame) -> DataFrame:
    """(threshold, fpr, tpr) for each distinct score from high to low, plus (0, 0).

    Counts per distinct score, then running totals in score order; the area
    under these points (trapezoids) is the exact AUC of the scores.
    """
    per = scores.groupBy(F.col("probability").alias("threshold")).agg(
        F.count(F.when(F.col("target") == 1, F.lit(1))).alias("pos"),
        F.count(F.when(F.col("target") == 0, F.lit(1))).alias("neg"))
    cum = running_totals(per, "threshold", ["pos", "neg"], descending=True)
    positives = per.select(F.sum("pos")).scalar()
    negatives = per.select(F.sum("neg")).scalar()
    pts = cum.select("threshold", (F.col("cum_neg") / negatives).alias("fpr"),
                     (F.col("cum_pos") / positives).alias("tpr"))
    origin = scores.sparkSession.createDataFrame([(float("inf"), 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return origin.unionByName(pts).orderBy(F.desc("threshold"))


# ---------------------------------------------------------------- folder jobs

def _clean_from(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return clean_applicants(t.applicants, t.targets)


def applicant_target_pairing_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pair_targets(t.applicants, t.targets)


def applicant_complete_cases_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return complete_cases(pair_targets(t.applicants, t.targets))


def applicant_valid_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return clean_applicants(t.applicants, t.targets, fresh_path(spark, "quarantine", "applicants"))


def categorical_levels_job(spark: SparkSession, folder: str) -> DataFrame:
    return categorical_levels(_clean_from(spark, folder))


def applicant_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return applicant_features_long(_clean_from(spark, folder))


def fitted_response_model(spark: SparkSession, folder: str) -> ResponseModel:
    """Cross-validate over the full grid and fit the best point, from the tables as they are now."""
    ensure_checkpoint_dir(spark)
    # Each row is worked on in hundreds of passes, so all cores get equal shares, however few files the tables have.
    clean = _clean_from(spark, folder).repartition(spark.sparkContext.defaultParallelism, "row_no")
    encoder, encoded = encode(clean)
    encoded = encoded.checkpoint()
    fitted = ResponseModel(encoded, grid(), cross_validate(encoded, grid()), encoder)
    fitted.save(fresh_path(spark, "models", "response_model"))
    return fitted


def response_model_job(spark: SparkSession, folder: str) -> DataFrame:
    fitted = fitted_response_model(spark, folder)
    roc_points(fitted.scores).write.mode("overwrite").parquet(fresh_path(spark, "reports", "response_model_roc"))
    return fitted.summary()


def response_model_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    return fitted_response_model(spark, folder).grid_table()


def response_model_factors_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much each applicant trait raises or lowers the chance of response."""
    return fitted_response_model(spark, folder).factors(categorical_levels(_clean_from(spark, folder)))


def applicant_scores_job(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Scores of all cleaned applicants, under the saved ``model`` if there is one; otherwise a new one is fitted."""
    if model is None:
        return fitted_response_model(spark, folder).scores
    clean = _clean_from(spark, folder)
    return clean.select("row_no", "target").join(saved_response_scores(spark, model, clean), "row_no")


def unanswered(applicants: DataFrame, targets: DataFrame) -> DataFrame:
    """Complete and valid applicants whose response isn't known; their ``target`` is a placeholder."""
    answered = targets.where("target is not null").select("row_no")
    return valid_rows(complete_cases(applicants.join(answered, "row_no", "left_anti").withColumn("target", F.lit(0))))


def new_applicant_scores_job(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Scores of the applicants whose response isn't known, under the saved ``model`` or a new one."""
    t = Tables(spark, folder)
    waiting = unanswered(t.applicants, t.targets)
    if model is None:
        return fitted_response_model(spark, folder).score(waiting)
    return saved_response_scores(spark, model, waiting)


def response_model_roc_job(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """The ROC curve of the scores of ``applicant_scores_job``."""
    return roc_points(applicant_scores_job(spark, folder, model))


# ------------------------------------------- reference SQL (DuckDB dialect)

_PAIRED = "SELECT a.*, t.target FROM applicants a JOIN targets t USING (row_no)"
_COMPLETE = ("SELECT * REPLACE (coalesce(num_utilized_cards, 0) AS num_utilized_cards) FROM (" + _PAIRED + ")")

APPLICANT_TARGET_PAIRING_SQL = _PAIRED

APPLICANT_COMPLETE_CASES_SQL = ("SELECT * FROM (" + _COMPLETE + ") WHERE "
                                + " AND ".join(f"{c} IS NOT NULL" for c in ("row_no", *COLUMNS, "target")))

APPLICANT_VALID_ROWS_SQL = APPLICANT_COMPLETE_CASES_SQL + """
  AND age >= 21 AND loan_term > 0
  AND num_children >= 0 AND num_dependents >= 0 AND personal_income >= 0 AND last_loan_amount >= 0
  AND down_payment >= 0 AND num_loans >= 0 AND num_payments >= 0 AND max_delay_order >= 0
  AND avg_delayed_payment_usd >= 0 AND num_utilized_cards >= 0
  AND months_at_residence BETWEEN 0 AND age * 12
  AND months_at_job BETWEEN 0 AND (age - 16) * 12
  AND num_closed_loans BETWEEN 0 AND num_loans
  AND num_payment_delays BETWEEN 0 AND num_payments
  AND max_delayed_payment_usd >= 0 AND max_delayed_payment_usd >= avg_delayed_payment_usd
"""

CATEGORICAL_LEVELS_SQL = ("WITH v AS (" + APPLICANT_VALID_ROWS_SQL + "), l AS (SELECT DISTINCT column_name, "
                          "level::INT AS level FROM (UNPIVOT (SELECT " + ", ".join(CATEGORICAL) + " FROM v) ON "
                          + ", ".join(CATEGORICAL) + " INTO NAME column_name VALUE level)) "
                          "SELECT column_name, level, (dense_rank() OVER (PARTITION BY column_name ORDER BY level) "
                          "- 1)::INT AS level_index FROM l")


def _features_sql() -> str:
    """Slots in table order: a numeric column one slot, a categorical one per level."""
    parts = []
    for pos, c in enumerate(COLUMNS):
        kind = "num" if c in NUMERIC else "cat"
        parts.append(f"SELECT row_no, label, {pos} AS pos, '{c}' AS column_name, '{kind}' AS kind, "
                     f"{c}::DOUBLE AS v FROM v")
    return f"""
WITH v AS (SELECT *, target::DOUBLE AS label FROM ({APPLICANT_VALID_ROWS_SQL})),
lv AS ({CATEGORICAL_LEVELS_SQL}),
width AS (SELECT pos, column_name, CASE WHEN kind = 'num' THEN 1 ELSE
            (SELECT count(*) FROM lv WHERE lv.column_name = c.column_name) END AS w
          FROM (SELECT DISTINCT pos, column_name, kind FROM ({" UNION ALL ".join(parts)})) c),
off AS (SELECT pos, column_name, coalesce(sum(w) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o
        FROM width),
long AS ({" UNION ALL ".join(parts)})
SELECT long.row_no, long.label,
       (off.o + CASE WHEN long.kind = 'num' THEN 0 ELSE lv.level_index END)::INT AS slot,
       CASE WHEN long.kind = 'num' THEN long.v ELSE 1.0 END AS value
FROM long JOIN off USING (pos)
LEFT JOIN lv ON long.kind = 'cat' AND lv.column_name = long.column_name AND lv.level = long.v::INT
WHERE CASE WHEN long.kind = 'num' THEN long.v ELSE 1.0 END <> 0
"""


APPLICANT_FEATURES_SQL = _features_sql()


def applicant_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quarantine_rows(complete_cases(pair_targets(t.applicants, t.targets)))
