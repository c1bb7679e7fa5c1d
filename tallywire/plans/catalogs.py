"""Reports on the rule and formula catalogs for catalog maintainers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywire.frames import aggregate, project
from tallywire.operators.hierarchy import transitive_closure
from tallywire.sources.rules import active_rules
from tallywire.sources.tables import Inputs, open_tables


def alert_rule_extract(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the active alarm rules as the alarm jobs read them, with all defaults applied."""
    return active_rules(open_tables(spark, inputs)).select(
        *(
            "alert_id",
            "alarm_code",
            "classification",
            "source",
            "rule_type",
            "frequency",
            "severity",
        ),
        *(
            "opening.instances",
            "opening.out_of_last",
            "opening.buffer_window",
            "opening.buffer_function",
            "codes",
        ),
    )


def kpi_dependency_closure(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find each formula's direct and transitive KPI and counter dependencies, flagging cycles and unresolved references.

    References are extracted by regex so that formulas that fail to parse are also covered.
    """
    tables = open_tables(spark, inputs)
    formulas_df = project(
        tables.read("kpi_formulas").where("deleted IS NOT TRUE"),
        code="kpi_code",
        kpis="regexp_extract_all(formula, 'KPI#([A-Za-z0-9]+)', 1)",
        counters="regexp_extract_all(formula, 'CK([0-9]+)', 1)",
    )
    paths_df = transitive_closure(
        project(formulas_df, source="code", target="explode(kpis)")
    )
    cycles_df = project(paths_df.where("source = target"), "target", cyclic="TRUE")
    counter_refs_df = project(
        formulas_df, target="code", defined="TRUE", counter_id="explode_outer(counters)"
    ).join(
        project(tables.read("counter_catalog"), "counter_id", listed="TRUE"),
        "counter_id",
        "left",
    )
    reflexive_closure_df = paths_df.unionByName(
        project(formulas_df, source="code", target="code", steps="0L")
    )
    return aggregate(
        reflexive_closure_df.join(counter_refs_df, "target", "left")
        .join(cycles_df, "target", "left")
        .withColumnRenamed("source", "kpi_code"),
        ["kpi_code"],
        kpis="sort_array(collect_set(target) FILTER (WHERE steps > 0))",
        counters="sort_array(collect_set(counter_id))",
        on_cycle="bool_or(steps > 0 AND target = kpi_code)",
        depth="CAST(IF(bool_or(cyclic), NULL, max(steps)) AS INT)",
        complete="bool_and(defined IS TRUE AND (counter_id IS NULL OR listed IS TRUE))",
    )
