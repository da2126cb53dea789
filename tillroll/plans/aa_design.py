"""A/A comparison of control-group designs for store experiments.

With no treatment, two store groups should not differ; how far their difference
spreads over many trials measures the noise a real experiment would face. Two
designs are compared: ``random`` draws two disjoint random groups; ``nearest``
draws the first group at random and gives each of its stores, in ascending id,
the nearest store (Euclidean distance of weekly revenue) not in the first group
and not taken earlier.

Every step is a DataFrame job: trials are rows (methods x sizes x iterations),
samples come from seeded MD5 draw keys, distances and neighbour lists are
computed once for all trials, the greedy matching runs per trial in parallel,
and the outcomes, summary and histogram are aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.experiments import (
    aa_histogram,
    aa_summary,
    arm_membership,
    mean_diffs,
    minimum_detectable_effect,
    random_std_theory,
    trial_differences,
)
from tillroll.operators.matching import (
    PANEL_INCOMPLETE,
    complete_stores,
    greedy_matching,
    neighbour_lists,
    pair_distances,
    panel_matrix,
    period_weeks,
    require_complete,
)
from tillroll.operators.sampling import (
    check_methods,
    design_specs,
    feasible_sizes,
    random_groups,
    ranked_draws,
    sampled_units,
    trial_grid,
)
from tillroll.plans.store_panel import (
    PANEL_END,
    PANEL_FORMAT,
    PANEL_START,
    PANEL_SUBJECT,
    PANEL_WEEKS,
    build_store_week_panel,
)
from tillroll.session import checkpoint_root
from tillroll.sources import read_from_folder, read_table, write_parquet

# Default design: group sizes, trials per size, seed and the designs compared.
AA_SIZES = (5, 20, 100)
AA_ITERATIONS = 1000
AA_SEED = 328
AA_METHODS = ("random", "nearest")
AA_BINS = 50


@dataclass
class AADesign:
    """Parameters of one A/A comparison."""

    start: str = PANEL_START
    end: str = PANEL_END
    unit_format: str = PANEL_FORMAT
    subject: int | None = PANEL_SUBJECT
    weeks_num: int = PANEL_WEEKS
    sizes: Sequence[int] = field(default_factory=lambda: AA_SIZES)
    iterations: int = AA_ITERATIONS
    seed: int = AA_SEED
    methods: Sequence[str] = field(default_factory=lambda: AA_METHODS)
    bins: int = AA_BINS


class AATrials:
    """Every intermediate table of one A/A comparison, built from the panel.

    The panel, the draws and the neighbour lists are small and feed several
    branches, so each is materialised once with a reliable checkpoint (in
    ``spark.checkpoint.dir``), which also cuts the lineage back to the receipt
    scan. The panel's store count decides which sizes are feasible (2k <= N)
    and how deep the neighbour lists must be.
    """

    def __init__(self, panel: DataFrame, design: AADesign, check_complete: bool = False):
        check_methods(design.methods)
        self.design = design
        if check_complete:
            panel = panel.withColumn("total_rto", F.when(
                F.col("total_rto").isNull(), F.raise_error(F.lit(PANEL_INCOMPLETE))
            ).otherwise(F.col("total_rto")).cast("decimal(28,2)"))
        checkpoint_root(panel.sparkSession)
        self.panel = panel.checkpoint()
        self.units = self.panel.select("store_id").distinct()
        self.n_units = self.units.count()
        self.sizes = feasible_sizes(self.n_units, design.sizes)

    def grid(self) -> DataFrame:
        return trial_grid(self.units, self.design.methods, self.design.sizes, self.design.iterations)

    @cached_property
    def _draws(self) -> DataFrame:
        return ranked_draws(self.units, design_specs(self.design.methods, self.sizes),
                            self.design.iterations, self.design.seed).checkpoint()

    def draws(self) -> DataFrame:
        return self._draws

    def sampled(self) -> DataFrame:
        return sampled_units(self.draws())

    def random_arms(self) -> DataFrame:
        return random_groups(self.draws())

    def matrix(self) -> DataFrame:
        return require_complete(panel_matrix(self.panel, period_weeks(self.design.start, self.design.end)))

    def _nearest_sizes(self) -> list[int]:
        return self.sizes if "nearest" in self.design.methods else []

    @cached_property
    def _neighbours(self) -> DataFrame:
        depth = min(2 * max(self._nearest_sizes()) - 1, self.n_units - 1)
        return neighbour_lists(pair_distances(self.matrix()), depth).checkpoint()

    def matches(self) -> DataFrame:
        if not self._nearest_sizes():
            return self.panel.sparkSession.createDataFrame(
                [], "group_size int, iteration int, arm1_store bigint, matched_store bigint, distance double")
        arm1 = self.sampled().where(F.col("method") == "nearest").select(
            "group_size", "iteration", "store_id")
        return greedy_matching(arm1, self._neighbours)

    def membership(self) -> DataFrame:
        return arm_membership(self.random_arms(), self.matches())

    def differences(self) -> DataFrame:
        """The outcome of every trial without its stores, for statistics over trials."""
        return trial_differences(self.membership(), self.panel)

    def outcomes(self) -> DataFrame:
        """The outcome of every trial with its stores; the matching runs once, for both uses."""
        return mean_diffs(self.membership().checkpoint(), self.panel)


def trials_from_tables(receipts: DataFrame, stores: DataFrame, design: AADesign,
                       check_complete: bool = False) -> AATrials:
    panel = build_store_week_panel(receipts, stores, design.start, design.end, design.unit_format,
                                   design.subject, design.weeks_num)
    return AATrials(panel, design, check_complete)


def run_aa_design_comparison(spark: SparkSession, receipts: str, stores: str, output_path: str,
                             design: AADesign | None = None) -> DataFrame:
    """Entry point: run every trial once and write outcomes, summary, histogram and
    minimum detectable effects.

    Writes ``<output_path>/trials`` (one row per trial), then derives
    ``<output_path>/summary``, ``<output_path>/histogram`` and
    ``<output_path>/mde`` from that written table, so all come from the same
    trials and the trial lineage is cut. An unknown method or an incomplete
    panel is rejected with a clear error.
    """
    design = design or AADesign()
    trials = trials_from_tables(read_table(spark, receipts, "receipts"),
                                read_table(spark, stores, "stores"), design, check_complete=True)
    write_parquet(trials.outcomes(), f"{output_path}/trials")
    outcomes = spark.read.parquet(f"{output_path}/trials")
    write_parquet(aa_summary(outcomes), f"{output_path}/summary", single_file=True)
    write_parquet(aa_histogram(outcomes, design.bins), f"{output_path}/histogram", single_file=True)
    summary = spark.read.parquet(f"{output_path}/summary")
    write_parquet(minimum_detectable_effect(summary, trials.panel), f"{output_path}/mde", single_file=True)
    return summary


def _trials(spark: SparkSession, tables_dir: str, check_complete: bool = False) -> AATrials:
    return trials_from_tables(read_from_folder(spark, tables_dir, "receipts"),
                              read_from_folder(spark, tables_dir, "stores"), AADesign(),
                              check_complete)


def aa_trial_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every method, feasible size and iteration of the default design."""
    return _trials(spark, tables_dir).grid()


def aa_sampled_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first arm of every trial."""
    return _trials(spark, tables_dir).sampled()


def aa_random_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two random arms of every random-design trial."""
    return _trials(spark, tables_dir).random_arms()


def aa_matched_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arm-1 stores and their greedily matched control stores, per nearest-design trial."""
    return _trials(spark, tables_dir, check_complete=True).matches()


def aa_mean_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome of every trial."""
    return _trials(spark, tables_dir).outcomes()


def aa_design_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and spread of the outcome per design and size."""
    return aa_summary(_trials(spark, tables_dir, check_complete=True).differences())


def aa_design_comparison_by_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comparison over every active store of the panel format, in any subject.

    One federal subject often has too few active stores for the larger groups
    (two disjoint groups of k need 2k stores); pooling the format's stores
    across subjects gives the study a larger population with the same design.
    Among so many stores some have a week in which no receipt has a total; as
    they can be neither compared nor matched, both designs draw from the others.
    """
    panel = build_store_week_panel(read_from_folder(spark, tables_dir, "receipts"),
                                   read_from_folder(spark, tables_dir, "stores"), subject=None)
    return aa_summary(AATrials(complete_stores(panel), AADesign(subject=None), check_complete=True).differences())


def aa_minimum_detectable_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per design and size, the smallest difference a test would detect (5% level, 80% power)."""
    trials = _trials(spark, tables_dir, check_complete=True)
    return minimum_detectable_effect(aa_summary(trials.differences()), trials.panel)


def aa_outcome_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50-bin density histogram of each design and size's outcomes."""
    return aa_histogram(_trials(spark, tables_dir, check_complete=True).differences(), AA_BINS)


def aa_random_std_theory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Theoretical spread of the random design per feasible size."""
    trials = _trials(spark, tables_dir)
    return random_std_theory(trials.panel, AA_SIZES)


# Plain-SQL statements of the same results (DuckDB dialect) over views named after the
# tables. The draws use the same MD5 keys as the jobs, so they are reproducible.
_PANEL_CTE = """
WITH revenue AS (
  SELECT h.store_id, CAST(weekofyear(h.rtl_txn_dt) AS INTEGER) AS week,
         CAST(sum(h.turnover_no_vat_amt) AS DECIMAL(28,2)) AS total_rto
  FROM receipts h JOIN stores s ON h.store_id = s.store_id
  WHERE h.rtl_txn_dt >= DATE '2020-02-24' AND h.rtl_txn_dt < DATE '2020-05-03'
    AND s.financial_unit_format_dk = 'D' AND s.federal_subject_dk = 77
  GROUP BY 1, 2),
panel AS (SELECT * FROM revenue WHERE store_id IN (
  SELECT store_id FROM revenue GROUP BY 1 HAVING count(*) = 10)),
units AS (SELECT DISTINCT store_id FROM panel),
n AS (SELECT count(*) AS n_units FROM units),
grid AS (
  SELECT m.method, CAST(k.group_size AS INTEGER) AS group_size, CAST(i.iteration AS INTEGER) AS iteration
  FROM (VALUES ('random'), ('nearest')) m(method)
  CROSS JOIN (VALUES (5), (20), (100)) k(group_size)
  CROSS JOIN range(0, 1000) i(iteration)
  CROSS JOIN n WHERE 2 * k.group_size <= n.n_units),
draws AS (
  SELECT g.method, g.group_size, g.iteration, u.store_id,
         row_number() OVER (PARTITION BY g.method, g.group_size, g.iteration
                            ORDER BY md5(concat_ws(':', '328', g.method, CAST(g.group_size AS VARCHAR),
                                                   CAST(g.iteration AS VARCHAR), CAST(u.store_id AS VARCHAR))),
                                     u.store_id) AS draw_rank
  FROM grid g CROSS JOIN units u)
"""

AA_TRIAL_GRID_SQL = _PANEL_CTE + "SELECT method, group_size, iteration FROM grid"

AA_SAMPLED_STORES_SQL = _PANEL_CTE + """
SELECT method, group_size, iteration, store_id FROM draws WHERE draw_rank <= group_size
"""

AA_RANDOM_GROUPS_SQL = _PANEL_CTE + """
SELECT group_size, iteration, CASE WHEN draw_rank <= group_size THEN 1 ELSE 2 END AS arm, store_id
FROM draws WHERE method = 'random' AND draw_rank <= 2 * group_size
"""

AA_RANDOM_STD_THEORY_SQL = _PANEL_CTE + """,
store_means AS (SELECT store_id, CAST(avg(total_rto) AS DOUBLE) AS m FROM panel GROUP BY 1),
stats AS (SELECT count(*) AS n_stores, var_samp(m) AS store_mean_var FROM store_means)
SELECT CAST(k.group_size AS INTEGER) AS group_size, CAST(s.n_stores AS BIGINT) AS n_stores,
       s.store_mean_var, sqrt(2 * s.store_mean_var / k.group_size) AS theory_std
FROM stats s CROSS JOIN (VALUES (5), (20), (100)) k(group_size)
WHERE 2 * k.group_size <= s.n_stores
"""
