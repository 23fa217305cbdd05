"""Intermediate tables derived from one data folder, each built once per instance.

Jobs that need, say, the ISIC pairs and the group rule table share one
``Built`` so the same plan is not rebuilt for each use.

``small(name)`` gives a derived code table ready to be joined with a large
table: it is written once to the shared checkpoint folder and read back.
That cuts its lineage, and Spark then plans the join from the table's real
size on disk: a broadcast hash join while it is under
``spark.sql.autoBroadcastJoinThreshold``, a sort-merge join beyond it. The
estimate Spark would otherwise make for a table built by several joins is
far too large, and the large table would be shuffled for nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codebridge.plans import classification, crosswalk, editions, establishments, intensity, trade
from codebridge.sources.staging import stage
from codebridge.sources.tables import Tables


class Built:
    """The intermediate tables of one data folder, built on first use; ``given`` inputs take the place of its own."""

    def __init__(self, spark: SparkSession, base_dir: str, **given: DataFrame):
        self.spark = spark
        self.t = Tables(spark, base_dir, **given)
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name, make):
        if name not in self._memo:
            self._memo[name] = make()
        return self._memo[name]

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` to a fresh folder of the checkpoint folder and read it back."""
        return stage(df, label)

    def small(self, name: str) -> DataFrame:
        """The derived table ``name`` (a property of this class), written once and read back."""
        key = f"small:{name}"
        if key not in self._memo:
            self._memo[key] = self.stage(getattr(self, name), f"lookup-{name}")
        return self._memo[key]

    @property
    def spine(self) -> DataFrame:
        return self._get("spine", lambda: classification.cnae_spine(self.t.cnae_long))

    @property
    def scnt_rows(self) -> DataFrame:
        return self._get("scnt_rows", lambda: classification.scnt_code_rows(self.t.scnt_sheet))

    @property
    def pairs(self) -> DataFrame:
        return self._get("pairs", lambda: classification.isic_cnae_pairs(self.t.isic_sheet))

    @property
    def graded(self) -> DataFrame:
        return self._get(
            "graded", lambda: intensity.isic_intensity_cardinality(self.t.ocde_sheet, self.pairs, ordered=False)
        )

    @property
    def rule_table(self) -> DataFrame:
        return self._get("rule_table", lambda: intensity.intensity_rule_table(self.t.cnae_wide, self.graded))

    @property
    def rule_classes(self) -> DataFrame:
        """Distinct (group, intensity class) pairs of the rule table."""
        return self._get("rule_classes", lambda: self.rule_table.select("cnae_grupo", "ocde_class").distinct())

    @property
    def vertical(self) -> DataFrame:
        """The vertical crosswalk, from a written copy of the rule table."""
        return self._get("vertical", lambda: crosswalk.vertical_crosswalk(self.spine, self.scnt_rows, self.pairs, self.small("rule_table")))

    @property
    def scnt_activities(self) -> DataFrame:
        """Distinct (code, activity) rows of the activity sheet, with the code's note."""
        return self._get("scnt_activities", lambda: self.scnt_rows.select("cnae", "scnt_ativ", "scnt_ativ_obs").distinct())

    @property
    def subclasses(self) -> DataFrame:
        return self._get("subclasses", lambda: classification.known_subclasses(self.t.cnae_wide))

    @property
    def current(self) -> DataFrame:
        return self._get("current", lambda: establishments.current_state(self.t.establishments))

    def current_of(self, *columns: str) -> DataFrame:
        """The current state holding only ``columns`` (plus the id and change time)."""
        return self._get(f"current:{columns}", lambda: establishments.current_state(self.t.establishments, columns))

    @property
    def ncm_map(self) -> DataFrame:
        return self._get("ncm_map", lambda: classification.ncm_isic_map(self.t.ncm_list))

    @property
    def products(self) -> DataFrame:
        return self._get("products", lambda: trade.product_list(self.ncm_map))

    @property
    def product_classes(self) -> DataFrame:
        return self._get("product_classes", lambda: trade.product_classes(self.ncm_map))

    @property
    def product_intensity(self) -> DataFrame:
        return self._get("product_intensity", lambda: trade.product_intensity(self.ncm_map, self.t.ocde_sheet))

    @property
    def product_usability(self) -> DataFrame:
        return self._get("product_usability", lambda: trade.product_usability(self.ncm_map))

    @property
    def aliases(self) -> DataFrame:
        return self._get("aliases", lambda: intensity.manufacturing_aliases(self.t.cnae_wide))

    @property
    def missions(self) -> DataFrame:
        return self._get("missions", lambda: classification.nib_missions(self.t.nib_sheet))

    @property
    def bridge(self) -> DataFrame:
        return self._get("bridge", lambda: editions.bridge_pairs(self.t.cnae_bridge))

    @property
    def product_activities(self) -> DataFrame:
        return self._get("product_activities", lambda: trade.product_activities(self.ncm_map, self.pairs, self.scnt_rows))

    @property
    def product_makers(self) -> DataFrame:
        return self._get("product_makers", lambda: trade.product_makers(self.ncm_map, self.pairs))

    @property
    def product_votes(self) -> DataFrame:
        return self._get("product_votes", lambda: trade.product_class_votes(self.ncm_map))
