"""Reply trees: find every root-to-leaf path, rank the branches, and format the best ones.

Paths are resolved by pointer jumping, so a thread of depth d takes log2(d) self-joins. The joins
carry only ids and scores, and partition each tree by message. The texts are shuffled once,
directly to the partition that formats their conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.chat_template import format_turns
from playtally.llm.frames import save_table
from playtally.llm.texts import text_or_empty
from playtally.operators.joins import sized_for_join, union_all
from playtally.operators.ranking import top_per_group

# For trees with more rows than this, only the selected messages' texts go to the tree's partition.
LARGE_TREE_ROWS = 4096


def _get_message_versions(messages: DataFrame, *content_cols: str) -> DataFrame:
    """Return a `(node, version)` pair of structs for each row.

    `node` is `(tree_id, message_id)`. `version` is `(score, ahead, *content_cols)`, where `ahead`
    is the parent node.
    """

    def build_node_key(id_col: str) -> Column:
        message_id = F.col(id_col).cast(messages.schema["message_id"].dataType)
        return F.struct("tree_id", message_id.alias("message_id"))

    score = F.zeroifnull(F.nanvl(F.col("score").cast("double"), F.lit(0.0)))
    parent = F.when(F.isnotnull("parent_id"), build_node_key("parent_id"))
    version = F.struct(score.alias("score"), parent.alias("ahead"), *content_cols)
    return messages.select(
        build_node_key("message_id").alias("node"), version.alias("version")
    )


def _deduplicate_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("node").agg(F.max("version").alias("version"))


def _compute_root_paths(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the `depth` and total `score` of each node's path to its root, and the jump tables.

    Jump table k maps a `node` to its 2^k-th ancestor, `ahead`. Each iteration resolves at least the
    pending path nearest its root, so if none is resolved, only cycles remain. Resolved paths that
    no pending path points to are dropped from the working set, so one deep thread doesn't cause
    all the shallow ones to be shuffled on every iteration.
    """
    paths = nodes.withColumn("depth", F.lit(1).cast("long"))
    resolved = []
    jump_tables = []
    resolved_targets = paths.limit(0)
    prev_pending_count = None
    while True:
        resolved.append(paths.filter(F.isnull("ahead")))
        paths = paths.filter(F.isnotnull("ahead"))
        pending_count = paths.count()
        if pending_count in (0, prev_pending_count):
            return union_all(resolved), jump_tables
        jump_tables.append(paths.select("node", "ahead"))
        targets = paths.select(F.col("ahead").alias("node")).distinct()
        resolved_targets = save_table(
            resolved_targets.unionByName(resolved[-1]).join(
                targets, "node", "left_semi"
            )
        )
        ancestor_paths = paths.unionByName(resolved_targets).toDF(
            "ahead", "more_score", "beyond", "more_depth"
        )
        extended_paths = paths.join(ancestor_paths, "ahead", "left").select(
            "node",
            (F.col("score") + F.zeroifnull("more_score")).alias("score"),
            F.col("beyond").alias("ahead"),
            (F.col("depth") + F.zeroifnull("more_depth")).alias("depth"),
        )
        paths = save_table(extended_paths)
        prev_pending_count = pending_count


def select_best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return each tree's top paths as `tree_id, branch, branch_score, turn, message_id` rows.

    `messages` has `tree_id, message_id, parent_id, score`; other columns are ignored.
    Paths are ranked by mean message score, then longest first, then by leaf id. `branch` is the
    rank, from 1 to `branches`, and `turn` starts at 0 at the root.

    A message whose parent is null or missing is a root. Messages on or below a cycle have no root
    and are dropped. Null and NaN scores count as 0, and null is a valid tree id or message id.
    Rows are deduplicated by message id within each tree, keeping the highest score. Empty input
    produces empty output.
    """
    nodes = save_table(
        _deduplicate_versions(_get_message_versions(messages)).select(
            "node", "version.*"
        )
    )
    root_paths, jump_tables = _compute_root_paths(nodes)
    parents = nodes.select(F.col("ahead").alias("node")).distinct()
    leaves = root_paths.join(
        nodes.select("node").join(parents, "node", "left_anti"), "node"
    )
    mean_score = (F.col("score") / F.col("depth")).alias("branch_score")
    paths = leaves.select("node.tree_id", "node", "depth", mean_score)
    rank_order = [F.desc("branch_score"), F.desc("depth"), "node"]
    steps = top_per_group(paths, ["tree_id"], rank_order, branches).select(
        F.struct("tree_id", F.col("position").alias("branch"), "branch_score").alias(
            "path"
        ),
        "node",
        (F.col("depth") - 1).alias("turn"),
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        ancestor = F.struct(
            F.col("ahead").alias("node"), (F.col("turn") - 2**level).alias("turn")
        )
        node_and_ancestor = F.inline(F.array(F.struct("node", "turn"), ancestor))
        steps = (
            steps.join(jump_table, "node", "left")
            .select("path", node_and_ancestor)
            .filter(F.col("turn") >= 0)
        )
    return steps.select("path.*", "turn", "node.message_id")


def _format_steps(steps: DataFrame, versions: DataFrame) -> DataFrame:
    """Format paths, taking each step's `role` and `text` from its message's maximum `version`.

    Forward-filling the versions over a window, instead of joining them, leaves the rows
    partitioned by tree, so formatting needs no further shuffle.
    """
    tree_window = Window.partitionBy("tree_id").orderBy(
        "message_id", F.asc_nulls_last("version")
    )
    running_window = tree_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    max_version = F.last("version", ignorenulls=True).over(running_window)
    turns = (
        union_all([steps, versions])
        .withColumn("said", max_version)
        .filter(F.isnotnull("turn"))
    )
    turns = turns.select(*steps.columns, "said.role", "said.text")
    return format_turns(turns, ["tree_id", "branch"], carried=["branch_score"])


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format each branch from `select_best_branches` as a conversation.

    `messages` must also have `role` and `text`. Returns `tree_id, branch, branch_score, formatted,
    loss_spans`; see `chat_template.format_turns`.
    """
    steps = select_best_branches(messages, branches)
    tree_hash = F.xxhash64("node.tree_id").alias("tree")
    versions = _get_message_versions(messages, "role", "text").select("*", tree_hash)
    large_trees = sized_for_join(
        versions.groupBy("tree").count().filter(F.col("count") > LARGE_TREE_ROWS)
    )
    if not large_trees.isEmpty():
        steps = save_table(steps)
        selected_nodes = steps.select(F.struct("tree_id", "message_id").alias("node"))
        selected_versions = versions.join(large_trees, "tree", "left_semi").join(
            selected_nodes, "node", "left_semi"
        )
        versions = union_all(
            [
                versions.join(large_trees, "tree", "left_anti"),
                _deduplicate_versions(selected_versions),
            ]
        )
    return _format_steps(steps, versions.select("node.*", "version"))


def format_chat_logs(turns: DataFrame) -> DataFrame:
    """Format linear `(conv_id, turn, role, text)` chat logs like `format_reply_trees`.

    Each row is a reply to the previous one. All rows are kept, including duplicates. Null turns
    sort last, and ties are broken by role and content hash. `tree_id` is the `conv_id`.
    """
    version = F.struct(
        text_or_empty("role").alias("role"), text_or_empty("text").alias("text")
    )
    messages = turns.select(
        F.col("conv_id").alias("tree_id"), "turn", version.alias("version")
    )
    messages = messages.withColumn("content", F.xxhash64("version"))
    sort_keys = F.asc_nulls_last("turn"), "role", "content"
    row_number = F.row_number().over(Window.partitionBy("tree_id").orderBy(*sort_keys))
    thread = messages.select("tree_id", "turn", "version.role", "content")
    thread = save_table(
        thread.select("tree_id", row_number.alias("message_id"), "content")
    )
    tree_cols = {
        "parent_id": F.nullifzero(F.col("message_id") - 1),
        "score": F.lit(0.0),
    }
    node = F.struct("tree_id", "message_id").alias("node")
    steps = (
        select_best_branches(thread.withColumns(tree_cols))
        .select("tree_id", "branch", "branch_score", "turn", node)
        .join(thread.select(node, F.col("content").alias("message_id")), "node")
        .drop("node")
    )
    return _format_steps(
        steps, messages.drop("turn").withColumnRenamed("content", "message_id")
    )
