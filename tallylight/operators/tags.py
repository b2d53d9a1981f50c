"""Attaching and detaching tags.

Each tag is stored both as a link table row and in its owner's denormalized tag list, which searches and reports
read. All link changes go through `replace_tag_links`, which refreshes the lists as part of the same change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.functions.columns import normalize_tags, search_case
from tallylight.operators.integrity import first_violation, build_row_rules
from tallylight.schema import TABLES, TAG_LINKS
from tallylight.snapshot import Change, Snapshot
from tallylight.sources.scratch import materialize


def get_tag_links(site: Snapshot, owner: str) -> DataFrame:
    """Return the tag link table for `media` or `categories`, deriving it from the tag lists if it is missing."""
    if TAG_LINKS[owner] in site:
        return site[TAG_LINKS[owner]]
    return (
        site[owner]
        .select("id", F.explode(normalize_tags()))
        .toDF(*TABLES[TAG_LINKS[owner]].columns)
    )


def refresh_tag_lists(
    owners: DataFrame, links: DataFrame, changed_ids: DataFrame
) -> DataFrame:
    """Return `owners` with tag lists rebuilt from `links` for the ids in the single-column `changed_ids`."""
    changed_ids = changed_ids.toDF("id").distinct()
    tag_lists = (
        changed_ids.join(links.toDF("id", "tag_name"), "id", "left")
        .groupBy("id")
        .agg(F.collect_set("tag_name"))
    )
    joined = owners.join(tag_lists.toDF("id", "linked"), "id", "left")
    return joined.withColumn("tags", F.coalesce(F.sort_array("linked"), "tags")).drop(
        "linked"
    )


def replace_tag_links(
    site: Snapshot, link_table: str, links: DataFrame, changed: DataFrame
) -> dict[str, DataFrame]:
    """Return the new link table and its parent table with refreshed tag lists.

    `changed` holds the links that were added or removed.
    """
    owner_fk = TABLES[link_table].foreign_keys[0]
    return {
        link_table: links,
        owner_fk.parent: refresh_tag_lists(
            site[owner_fk.parent], links, changed.select(owner_fk.name)
        ),
    }


def update_tags(
    site: Snapshot, attach: DataFrame, detach: DataFrame, owner: str = "media"
) -> Change:
    """Attach and then detach (id, tag) links of `media` or `categories`, ignoring case.

    Attaching an existing link or detaching a missing one is a no-op, and new tags are added to the `tags` table.
    Null or overlong tags and unknown owners are rejected. The report lists the links actually added or removed.
    """
    table = TABLES[TAG_LINKS[owner]]
    key = table.columns[0]
    links = get_tag_links(site, owner)
    normalized_columns = [key, search_case("tag_name").alias("tag_name")]
    attach, detach = (
        df.toDF(*table.columns).select(normalized_columns) for df in (attach, detach)
    )
    owners = site[owner].select(F.col("id").alias(key), F.lit(True).alias("known"))
    reason = first_violation(
        {**build_row_rules(table), f"orphan:{key}": F.isnull("known")}
    )
    validated = materialize(
        attach.distinct()
        .join(owners, key, "left")
        .select(*table.columns, reason.alias("reason"))
    )

    accepted = validated.filter(F.isnull("reason")).drop("reason")
    added = accepted.join(links.union(detach), table.columns, "left_anti").withColumn(
        "change", F.lit("attached")
    )
    removed = links.join(detach, table.columns, "left_semi").withColumn(
        "change", F.lit("detached")
    )
    report = materialize(added.union(removed))
    added = report.filter(F.col("change") == "attached").drop("change")

    tables = replace_tag_links(
        site,
        table.name,
        links.join(report, table.columns, "left_anti").union(added),
        report,
    )
    if "tags" in site:
        new_tags = added.select(F.col("tag_name").alias("name")).subtract(site["tags"])
        tables["tags"] = site["tags"].union(new_tags)
    return Change(
        report=report, tables=tables, rejected=validated.filter(F.isnotnull("reason"))
    )
