"""Leave-one-fold-out Naive Bayes on hashed features, as one Spark plan.

The corpus is read, deduplicated, tokenised and hashed once; the hashed cells
are stored below the shared checkpoint folder, a row per document and size.
Every lap's model is then derived from small per-fold sums (see
``operators.bayes``), broadcast behind a size check, and all validation and
hold-out documents are scored in a single pass over the cells.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayesmill.config import ExperimentConfig
from bayesmill.operators import bayes
from bayesmill.operators.batches import hash_vectors_in_batches
from bayesmill.operators.features import hash_vectors
from bayesmill.operators.metrics import COUNT_COLUMNS, confusion, round3, summary_ratios
from bayesmill.operators.text import spread, term_bags, term_bags_by_stop_list
from bayesmill.session import work_folder
from bayesmill.sources.mail import scan_corpus, scan_stopwords

REPORT_COLUMNS = ["phase", "lap", "num_features", "signed", "tp", "fp", "fn", "tn",
                  "recall", "precision", "f1", "accuracy"]
PHASE_ORDER = {"lap": 0, "pooled": 1, "holdout": 2}
KEYS = ["doc_id", "fold", "label"]


class ExperimentError(ValueError):
    """A configuration that cannot be run, with a short reason code."""

    def __init__(self, reason: str, message: str):
        super().__init__(f"{reason}: {message}")
        self.reason = reason


def stop_words_for(stop_lists: DataFrame, name: str | None) -> DataFrame | None:
    return None if name is None else scan_stopwords(stop_lists, name)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The same rows, written once below the shared checkpoint folder and read from there."""
    folder = work_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def corpus_bags(mail_files: DataFrame, stop_lists: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """The same terms and counts as ``corpus_counts``, with those of a document in one row."""
    docs = scan_corpus(mail_files, cfg.root, cfg.marker)
    return term_bags(docs, stop_words_for(stop_lists, cfg.stop_list))


def bags_under(docs: DataFrame, stop_lists: DataFrame, stop_list: str | None) -> DataFrame:
    """Terms of documents without the words of a stop list, as in ``corpus_bags``.

    Quicker for a corpus that is counted under one configuration after the other.
    """
    words = scan_stopwords(stop_lists, stop_list).select(F.lit("").alias("stop_list"), "word")
    return term_bags_by_stop_list(docs, words, [""]).drop("stop_list")


def vectors_under(docs: DataFrame, stop_lists: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Hashed vectors of documents under the stop list, sizes and signs of a configuration."""
    return hash_vectors_in_batches(bags_under(docs, stop_lists, cfg.stop_list), cfg.sizes, cfg.signed)


def corpus_counts(mail_files: DataFrame, stop_lists: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Term counts of the corpus under ``cfg.root`` with ``cfg.stop_list`` removed."""
    return spread(corpus_bags(mail_files, stop_lists, cfg))


def require_fold(cfg: ExperimentConfig, folds: list[str]) -> None:
    """Refuse a test fold that isn't among the folds; only the production model goes without one."""
    if cfg.test_fold not in (*folds, bayes.ALL_FOLDS):
        raise ExperimentError("no_test_fold", f"{cfg.test_fold} is not a fold of {cfg.root}")


class HashExperiment:
    """The hashed-feature experiment for one configuration.

    ``bags`` may be supplied to share one table of terms between
    configurations that differ only in hashing, sizes, test fold or refit,
    and ``vectors``, the hashed ones of another experiment, for the last two.
    """

    def __init__(self, spark, mail_files: DataFrame, stop_lists: DataFrame, cfg: ExperimentConfig,
                 bags: DataFrame | None = None, materialize: bool = True, vectors: DataFrame | None = None):
        self.spark = spark
        self.cfg = cfg
        self.materialize = materialize
        if vectors is None:
            bags = bags if bags is not None else corpus_bags(mail_files, stop_lists, cfg)
            vectors = hash_vectors(bags, cfg.sizes, cfg.signed)
            if materialize:
                vectors = stored(vectors, "vectors")
        self.vectors = vectors
        self.cells = vectors.select(*KEYS, "num_features", F.inline("buckets"))

    # -- documents and folds -------------------------------------------------
    @cached_property
    def documents(self) -> DataFrame:
        """Documents with at least one kept term (every one has cells at each size)."""
        first = self.cfg.sizes[0]
        return self.vectors.where(F.col("num_features") == first).select(*KEYS)

    @cached_property
    def docs_per_fold(self) -> list:
        """(fold, d0, d1) per fold with documents; one row per fold, so small."""
        return sorted(bayes.fold_docs(self.documents).collect(), key=lambda r: r["fold"])

    @property
    def folds(self) -> list[str]:
        return [r["fold"] for r in self.docs_per_fold]

    @property
    def laps(self) -> list[str]:
        """Validation laps: folds other than the test fold, in ascending binary order."""
        return [f for f in self.folds if f != self.cfg.test_fold]

    def holdout_key(self, refit: bool) -> str | None:
        if refit:
            return bayes.ALL_FOLDS
        return self.laps[-1] if self.laps else None

    # -- models ------------------------------------------------------------
    def training_cells(self) -> DataFrame:
        return self.cells.where(F.col("fold") != self.cfg.test_fold)

    @cached_property
    def fold_mass(self) -> DataFrame:
        """Per-fold class sums of the non-test cells, materialised once.

        At most folds x sum(sizes) rows whatever the corpus size; every model
        of the run is derived from this table, so the cells are read for
        training only once.
        """
        mass = bayes.fold_mass(self.training_cells())
        return mass.checkpoint() if self.materialize else mass

    def training_docs(self) -> DataFrame:
        """Per-fold class document counts of the non-test folds, from the collected fold list."""
        rows = [(r["fold"], r["d0"], r["d1"]) for r in self.docs_per_fold if r["fold"] != self.cfg.test_fold]
        return self.spark.createDataFrame(rows, "fold string, d0 long, d1 long")

    def models(self, with_all: bool = False, laps: list[str] | None = None) -> DataFrame:
        self.require_test_fold()
        laps = self.laps if laps is None else laps
        specs = bayes.model_specs(self.spark, laps, with_all)
        return bayes.train_models(self.fold_mass, self.training_docs(), specs,
                                  self.cfg.sizes, self.cfg.smoothing)

    def broadcast_ok(self, n_models: int) -> bool:
        return bayes.model_rows_bound(n_models, self.cfg.sizes) <= bayes.MAX_BROADCAST_MODEL_ROWS

    def full_model(self) -> DataFrame:
        """Model per size trained on every non-test document, in long form."""
        return bayes.long_form(self.models(with_all=True, laps=[]))

    # -- scoring -------------------------------------------------------------
    def scored(self, holdout_refits=(False,), laps: list[str] | None = None,
               validation: bool = True) -> DataFrame:
        """Scores of validation documents (own lap's model) and test documents.

        Test documents are scored once per entry of ``holdout_refits``: by the
        last lap's model (False) or by the model of all non-test folds (True).
        Columns: phase, lap, refit, doc_id, fold, label, num_features,
        score_0, score_1, prediction.
        """
        laps = self.laps if laps is None else laps
        T = self.cfg.test_fold
        keys = sorted({k for k in (self.holdout_key(r) for r in holdout_refits) if k is not None})
        with_all = bayes.ALL_FOLDS in keys
        model_laps = sorted(set(laps if validation else []) | {k for k in keys if k != bayes.ALL_FOLDS})
        models = self.models(with_all=with_all, laps=model_laps)
        cells = self.cells
        parts = []
        if validation:
            parts.append(cells.where(F.col("fold").isin(laps) if laps else F.lit(False))
                         .withColumn("model", F.col("fold")))
        if keys:
            parts.append(cells.where(F.col("fold") == T)
                         .withColumn("model", F.explode(F.array(*[F.lit(k) for k in keys]))))
        if not parts:
            return self.spark.createDataFrame([], "phase string, lap string, refit boolean, doc_id string, "
                                              "fold string, label int, num_features int, score_0 double, "
                                              "score_1 double, prediction int")
        assigned = parts[0]
        for p in parts[1:]:
            assigned = assigned.unionByName(p)
        n_models = len(model_laps) + int(with_all)
        scores = bayes.score_cells(assigned, models, self.broadcast_ok(n_models), keys=KEYS)
        is_test = F.col("fold") == T
        return scores.select(
            F.when(is_test, F.lit("holdout")).otherwise(F.lit("lap")).alias("phase"),
            F.when(is_test, F.lit(None).cast("string")).otherwise(F.col("fold")).alias("lap"),
            F.when(is_test, F.col("model") == bayes.ALL_FOLDS).alias("refit"),
            "doc_id", "fold", "label", "num_features", "score_0", "score_1", "prediction")

    # -- results -------------------------------------------------------------
    def phase_counts(self, holdout_refits=(False,)) -> DataFrame:
        """Confusion counts per (phase, lap, refit, num_features)."""
        return confusion(self.scored(holdout_refits), ["phase", "lap", "refit", "num_features"])

    def cross_validate(self) -> DataFrame:
        counts = confusion(self.scored(holdout_refits=()), ["lap", "num_features"])
        return summary_ratios(counts).select("lap", "num_features", "tp", "fp", "fn", "tn", "n",
                                             "recall", "precision", "f1", "accuracy")

    def pooled(self) -> DataFrame:
        counts = (confusion(self.scored(holdout_refits=()), ["lap", "num_features"])
                  .groupBy("num_features").agg(*[F.sum(c).cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")]))
        return summary_ratios(counts).select("num_features", "tp", "fp", "fn", "tn", "n",
                                             "recall", "precision", "f1", "accuracy")

    def require_test_fold(self) -> None:
        require_fold(self.cfg, self.folds)

    def holdout(self, refit: bool | None = None) -> DataFrame:
        self.require_test_fold()
        refit = self.cfg.refit if refit is None else refit
        scored = self.scored(holdout_refits=(refit,), validation=False)
        return summary_ratios(confusion(scored, ["num_features"])).select(
            "num_features", "tp", "fp", "fn", "tn", "n", "recall", "precision", "f1", "accuracy")

    def report(self) -> DataFrame:
        """Report rows: per lap and size, pooled per size, hold-out per size."""
        self.require_test_fold()
        rows = with_pooled(self.phase_counts(holdout_refits=(self.cfg.refit,)), F.col("num_features"))
        return report_rows(summary_ratios(rows), self.cfg.signed)


    # -- every fold as the test fold ---------------------------------------------
    def rotation(self, refit: bool | None = None) -> DataFrame:
        """Pooled validation and hold-out rows with each fold in turn as the test fold.

        One plan: per-fold class sums over all folds are computed once; the
        model for test fold T and lap L is the total minus folds T and L
        (and the refit model the total minus T).  Each cell meets the weights of
        all test folds at once, so it is neither copied nor read again for them.
        """
        refit = self.cfg.refit if refit is None else refit
        folds = self.folds
        last = {t: max(f for f in folds if f != t) for t in folds if len(folds) > 1}
        specs = [(f"{t}/{lap}", t, lap) for t in last for lap in folds if lap != t]
        if refit:
            specs += [(f"{t}/", t, None) for t in last]
        spec_df = self.spark.createDataFrame(specs, "model string, exclude string, exclude2 string")
        docs = self.spark.createDataFrame([(r["fold"], r["d0"], r["d1"]) for r in self.docs_per_fold],
                                          "fold string, d0 long, d1 long")
        mass = bayes.fold_mass(self.cells)
        mass = mass.checkpoint() if self.materialize else mass
        models = bayes.train_models(mass, docs, spec_df, self.cfg.sizes, self.cfg.smoothing)
        tests = list(last)
        hold = {t: (f"{t}/" if refit else f"{t}/{last[t]}") for t in tests}
        # Which fold a model scores under which test fold.  A bucket carries the weights of all test folds side by side.
        # Test folds go by number there, as the maximum of a string would have Spark sort all cells.
        uses = [(f"{t}/{lap}", n, lap) for n, t in enumerate(tests) for lap in folds if lap != t] + [(hold[t], n, t) for n, t in enumerate(tests)]
        models = models.join(F.broadcast(self.spark.createDataFrame(uses, "model string, test int, fold string")), "model").checkpoint()
        weights = models.groupBy("fold", "num_features", "idx").agg(F.array_sort(F.collect_list(F.struct("test", "t0", "t1"))).alias("w"))
        weights = F.broadcast(weights) if self.broadcast_ok(len(uses)) else weights
        at = [F.get("w", F.lit(i)) for i in range(max(1, len(tests)))]  # a single fold is no test fold, and has no rows here
        sums = [F.struct(F.max(w.test).alias("test"), *[F.sum(F.col("value") * w[f"t{c}"]).alias(f"sum_{c}") for c in (0, 1)]) for w in at]
        priors = (models.where("idx = 0")  # a row for each model and size
                  .select("test", F.get(F.array(*[F.lit(t) for t in tests] or [F.lit("")]), F.col("test")).alias("test_fold"), "fold", "num_features", "p0", "p1"))
        summed = (self.cells.join(weights, ["fold", "num_features", "idx"]).groupBy("doc_id", "fold", "label", "num_features")
                  .agg(F.array(*sums).alias("s")).select("fold", "label", "num_features", F.inline("s")).where("test is not null"))
        scores = (summed.join(F.broadcast(priors), ["test", "fold", "num_features"])
                  .withColumns({f"score_{c}": F.col(f"p{c}") + F.col(f"sum_{c}") for c in (0, 1)})
                  .withColumn("prediction", bayes.prediction_of("score_0", "score_1")))
        phase = F.when(F.col("fold") == F.col("test_fold"), "holdout").otherwise("pooled")
        rows = confusion(scores.withColumn("phase", phase), ["test_fold", "phase", "num_features"])
        return summary_ratios(rows).select("test_fold", "phase", "num_features", "tp", "fp", "fn", "tn",
                                           "recall", "precision", "f1", "accuracy")


def with_pooled(counts: DataFrame, pooled_size) -> DataFrame:
    """Confusion counts per phase, lap, refit and size, together with those pooled over all laps.

    Each lap's counts go into two sums, so that the documents behind them are scored once.
    """
    row = lambda phase, lap, size: F.struct(phase.alias("phase"), lap.alias("lap"), size.cast("int").alias("num_features"))
    own = row(F.col("phase"), F.col("lap"), F.when(F.col("phase") == "lap", F.col("num_features")).otherwise(pooled_size))
    pooled = row(F.lit("pooled"), F.lit(None).cast("string"), pooled_size)
    sums = F.when(F.col("phase") == "lap", F.array(own, pooled)).otherwise(F.array(own))
    return (counts.select("refit", F.explode(sums).alias("row"), *COUNT_COLUMNS).select("row.*", "refit", *COUNT_COLUMNS)
            .groupBy("phase", "lap", "refit", "num_features").agg(*[F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS]))


def report_rows(rows: DataFrame, signed) -> DataFrame:
    """Shape summary rows as report rows: ratios to 3 decimals, in report order."""
    order = F.when(F.col("phase") == "lap", 0).when(F.col("phase") == "pooled", 1).otherwise(2)
    out = round3(rows).withColumn("signed", F.lit(signed).cast("boolean"))
    return (out.withColumn("_order", order)
            .orderBy("_order", "lap", "num_features").drop("_order")
            .select(*REPORT_COLUMNS))
