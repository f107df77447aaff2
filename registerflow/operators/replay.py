"""Replay weekly-gated refresh runs to determine which files they save.

A run processes its page's links in order, saves each file missing from the publisher's folder, and
stops at the first fetch failure. A run that saves at least one file without stopping closes its week,
and later runs in that week are skipped. Each run's result therefore depends on all previous runs.

Only this order-dependent part is replayed sequentially. Aggregations resolve everything else first and
bundle files that must have the same outcome, so a page with a million new links is a single step. Each
publisher's history is then split into independent chains of weeks, which are replayed in parallel.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    concat_ws,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from registerflow.operators.harvest import LINK_ORDER, PAGE_ORDER
from registerflow.operators.joins import join_details
from registerflow.operators.ordering import first_per_key
from registerflow.operators.runs import WEEK_KEY
from registerflow.sources.scratch import materialize

PUBLISHER_FILE_KEY = ["url", "file_name"]
STEP_KEY = ["page_id", "gate", "bundle"]
CHAIN_KEY = ["url", "chain"]
STEPS_PER_BATCH = 10_000
# Larger than any real link position on a page.
END_OF_PAGE_POS = 1 << 32


def replay_saves(links: DataFrame) -> DataFrame:
    """Return the links whose file is saved, each with its run's `closes_week` flag.

    `links` holds the links to missing files on pages of open weeks, with `week_key` and `fetchable`
    columns. It is scanned a fixed number of times, regardless of the length of a publisher's history.
    """
    bundled_links = bundle_links(links)
    sorted_steps = (
        build_step_chains(bundled_links)
        .repartition(*CHAIN_KEY)
        .sortWithinPartitions(*CHAIN_KEY, *PAGE_ORDER, "gate")
    )
    save_steps = sorted_steps.mapInArrow(
        _replay_batches,
        "page_id BIGINT, gate BIGINT, bundle STRING, closes_week BOOLEAN",
    )
    return materialize(
        join_details(bundled_links, save_steps, STEP_KEY).select(
            *links.columns, "closes_week"
        )
    )


def with_failed_writes(links: DataFrame, failed_files: DataFrame) -> DataFrame:
    """Mark links to unwritable files as unfetchable and order them last, so a run saves its other files before stopping."""
    flagged_links = join_details(
        links,
        failed_files.select(*PUBLISHER_FILE_KEY, lit(True).alias("failed")),
        PUBLISHER_FILE_KEY,
        "left",
    )
    write_failed = expr("fetchable AND failed IS TRUE")
    pos = col("pos") + when(write_failed, END_OF_PAGE_POS).otherwise(0)
    return flagged_links.withColumns(
        {"pos": pos, "fetchable": col("fetchable") & ~write_failed}
    ).drop("failed")


def bundle_links(links: DataFrame) -> DataFrame:
    """Return the links that can affect which files are saved, with `gate` and `bundle` columns added.

    `gate` is 0 if the run is guaranteed to reach the link, and otherwise increases with the link's position.
    Files with the same runs and gates form a bundle, and are saved together or not at all.
    """
    candidates = materialize(_filter_candidate_links(links))
    page_bounds = candidates.groupBy("page_id").agg(
        expr("min(pos) FILTER (WHERE hopeless) AS last_pos"),
        expr("min(pos) FILTER (WHERE fetchable) AS first_save"),
    )
    eligible_links = join_details(
        candidates,
        page_bounds.filter("first_save <= coalesce(last_pos, first_save)"),
        ["page_id"],
    )
    reachable_links = eligible_links.filter("pos <= coalesce(last_pos, pos)").select(
        *links.columns, "gate"
    )
    # Keep only the first gate-0 link per file and week: if its run is skipped, so are the later ones.
    keyed_links = reachable_links.withColumn(
        "unsure_in", expr("if(gate > 0, page_id, NULL)")
    )
    deduplicated = materialize(
        first_per_key(
            keyed_links,
            [*PUBLISHER_FILE_KEY, "week_key", "unsure_in", "gate"],
            LINK_ORDER,
        )
    )

    hash_parts = (bit_xor(xxhash64(lit(seed), "page_id", "gate")) for seed in range(2))
    return join_details(
        deduplicated,
        deduplicated.groupBy(*PUBLISHER_FILE_KEY).agg(
            concat_ws(" ", *hash_parts).alias("bundle")
        ),
        PUBLISHER_FILE_KEY,
    )


def build_step_chains(bundled_links: DataFrame) -> DataFrame:
    """Return the distinct steps in the output of `bundle_links`, each with a per-publisher `chain` number.

    A week affects a later week only if it may save a bundle that the later week also links to. A chain
    ends when no such dependency extends past it. Permanently dead links create no dependencies.
    """
    steps = materialize(
        bundled_links.select(*WEEK_KEY, "fetched_at", *STEP_KEY, "fetchable").distinct()
    )
    run_sort_key = struct(*PAGE_ORDER)
    bundle_key = ["url", "bundle"]
    weeks = (
        join_details(
            steps,
            steps.groupBy(*bundle_key).agg(F.max(run_sort_key).alias("last_run")),
            bundle_key,
        )
        .groupBy(*WEEK_KEY)
        .agg(
            F.min(run_sort_key).alias("first_run"),
            expr("max(last_run) FILTER (WHERE fetchable) AS reach"),
        )
    )
    # Each window partition has one row per calendar week, regardless of the publisher's run and link counts.
    publisher_window = Window.partitionBy("url").orderBy("first_run")
    continues_chain = F.max("reach").over(
        publisher_window.rowsBetween(Window.unboundedPreceding, -1)
    ) >= col("first_run")
    flagged_weeks = weeks.withColumn("begins", ~continues_chain.eqNullSafe(True))
    return join_details(
        steps,
        flagged_weeks.select(
            *WEEK_KEY, count_if("begins").over(publisher_window).alias("chain")
        ),
        WEEK_KEY,
    )


def _filter_candidate_links(links: DataFrame) -> DataFrame:
    """Keep each file's links up to and including its first guaranteed save, and add `gate` and `hopeless`.

    A save is guaranteed by a gate-0 link in the week's first run, which is never skipped. `hopeless` flags
    links that always stop their run: they are unfetchable, and no earlier link could have saved the file.
    """
    runs = links.groupBy(*WEEK_KEY, *PAGE_ORDER).agg(
        expr("min(pos) FILTER (WHERE NOT fetchable) AS first_dead")
    )
    first_runs = runs.groupBy(*WEEK_KEY).agg(
        F.min(struct(*PAGE_ORDER))["page_id"].alias("opener")
    )
    runs = join_details(runs, first_runs, WEEK_KEY).select(
        "page_id", "first_dead", "opener"
    )
    gated_links = join_details(links, runs, ["page_id"]).withColumn(
        "gate", expr("if(pos >= first_dead, pos + 1, 0)")
    )

    link_sort_key = struct(*LINK_ORDER)
    file_bounds = gated_links.groupBy(*PUBLISHER_FILE_KEY).agg(
        F.min(when(col("fetchable"), link_sort_key)).alias("earliest"),
        F.min(when(expr("gate = 0 AND page_id = opener"), link_sort_key)).alias(
            "latest"
        ),
    )
    stops_run = (isnull("earliest") | (link_sort_key < col("earliest"))).alias(
        "hopeless"
    )
    candidates = join_details(gated_links, file_bounds, PUBLISHER_FILE_KEY).filter(
        isnull("latest") | (link_sort_key <= col("latest"))
    )
    return candidates.select(*links.columns, "gate", stops_run)


def _replay_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    steps = chain.from_iterable(batch.to_pylist() for batch in batches)
    save_steps = chain.from_iterable(
        _replay_chain(chain_steps)
        for _, chain_steps in groupby(steps, itemgetter(*CHAIN_KEY))
    )
    while chunk := list(islice(save_steps, STEPS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)


def _replay_chain(steps: Iterable[dict]) -> Iterator[dict]:
    """Replay one chain's steps in order, and yield those that save their bundle."""
    saved_bundles, closed_week = set(), None
    for (_, week), run_steps in groupby(steps, itemgetter("page_id", "week_key")):
        if week == closed_week:
            continue
        saves = []
        for step in run_steps:
            if step["bundle"] in saved_bundles:
                continue
            if not step["fetchable"]:
                break
            saved_bundles.add(step["bundle"])
            saves.append({name: step[name] for name in STEP_KEY})
        else:
            closed_week = week if saves else closed_week
        yield from (save | {"closes_week": week == closed_week} for save in saves)


def replay_outcomes(runs: DataFrame, links: DataFrame, saves: DataFrame) -> DataFrame:
    """Compute each run's `outcome` and `files_saved` from the input (`links`) and output (`saves`) of `replay_saves`.

    `runs` must include `gated` (the week was already closed) and `link_count` (null if the page fetch failed).
    """
    link_sort_key = struct(*LINK_ORDER)
    stopped_runs = (
        join_details(
            links.filter("NOT fetchable"),
            saves.select(*PUBLISHER_FILE_KEY, link_sort_key.alias("saved_at")),
            PUBLISHER_FILE_KEY,
            "left",
        )
        .filter(isnull("saved_at") | (link_sort_key < col("saved_at")))
        .selectExpr("page_id", "true AS stopped")
    )
    run_stats = (
        stopped_runs.union(saves.selectExpr("page_id", "false"))
        .groupBy("page_id")
        .agg(
            bool_or("stopped").alias("stopped"),
            expr("count_if(NOT stopped) AS files_saved"),
        )
    )
    closing_runs = (
        saves.filter("closes_week")
        .groupBy(*WEEK_KEY)
        .agg(F.min(struct(*PAGE_ORDER)).alias("closing_run"))
    )
    outcome = """CASE
        WHEN gated OR struct(fetched_at, page_id) > closing_run THEN 'skipped'
        WHEN link_count IS NULL OR stopped THEN 'error'
        WHEN link_count = 0 THEN 'no_links'
        WHEN files_saved > 0 THEN 'loaded'
        ELSE 'nothing_new' END AS outcome"""
    return join_details(
        runs.join(run_stats, "page_id", "left"), closing_runs, WEEK_KEY, "left"
    ).selectExpr(
        "page_id", *WEEK_KEY, outcome, "coalesce(files_saved, 0) AS files_saved"
    )
