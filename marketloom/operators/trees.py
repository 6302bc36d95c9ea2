"""Summary trees over quarterly reports and question walks down them.

A report's first document is wrapped into word-preserving chunks.  Each
chunk is a leaf (``chunk_i``) with a summary; above ten chunks, runs of five
leaves hang from group nodes (``group_j``) whose summary summarises the
joined leaf summaries; everything hangs from ``root``, whose summary covers
its children in the same way.  Leaves and groups also carry the distinct words
of all text below them (``terms``), by which the built-in navigator finds its way.  Trees are keyed by
``(path, node_id)`` and carry the hash of the text they were built from, so
a rebuild reuses every tree whose text did not change.

A walk starts every question at its report's root and runs in rounds: each
round joins the open walks to their current node and its children, asks the
navigator for a reply, classifies the reply and moves, answers or fails.
Replies and state are checkpointed every round, so a navigator call never
reruns.

The summariser and navigator are ``Column -> Column`` functions.  The
defaults are built-in expressions (extractive summaries, word-overlap
navigation); a model plugs in as a pandas UDF with the same signature.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.summaries import telling_sentences
from marketloom.operators.filings import wrap_chunks, wrap_text, with_document
from marketloom.session import ensure_checkpoint_dir

GROUP_SIZE = 5
FLAT_LIMIT = 10
ANSWER, NAVIGATE = "ANSWER:", "NAVIGATE:"

Summarizer = Callable[[Column], Column]
Navigator = Callable[[Column], Column]


def _words(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))),
                                             r"[^\p{L}\p{N}]+"), lambda w: w != ""))


def _summary_of(members: Column, summarize: Summarizer) -> Column:
    """Summary of ``(ordinal, summary)`` members, joined in order with blank lines."""
    return F.coalesce(summarize(F.array_join(F.transform(F.array_sort(members), lambda m: m["summary"]),
                                             "\n\n")), F.lit(""))


def wrapped_reports(files: DataFrame, width: int = 8000) -> DataFrame:
    """Reports with a first document: ``path, symbol, text_hash, chunks, tags``."""
    docs = with_document(files).filter(F.col("document").isNotNull())
    tags = F.array_sort(F.array_distinct(F.transform(
        F.regexp_extract_all("document", F.lit(r"<\s*([A-Za-z][A-Za-z0-9-]*)"), 1),
        lambda t: F.lower(t))))
    return docs.select("path", "symbol", F.sha2("document", 256).alias("text_hash"),
                       wrap_chunks(wrap_text("document"), width).alias("chunks"),
                       tags.alias("tags"))


def build_trees(reports: DataFrame, summarize: Summarizer | None = None) -> DataFrame:
    """Node table: ``path, node_id, parent_id, level, ordinal, raw_text, summary, terms, text_hash``.

    Leaves come straight from each report's chunk array.  Group and root
    summaries need a shuffle, on ``(path, parent)``, that carries summaries and
    words but no chunk text.  Leaves and groups are checkpointed, so the
    summariser runs once per node.
    """
    ensure_checkpoint_dir(reports.sparkSession)
    summarize = summarize or telling_sentences
    n = F.size("chunks")
    leaves = reports.select("path", "text_hash", n.alias("_n"),
                            F.posexplode("chunks").alias("ordinal", "raw_text"))
    grouped = F.col("_n") > FLAT_LIMIT
    group_of = F.floor(F.col("ordinal") / GROUP_SIZE).cast("int")
    leaves = leaves.select(
        "path", F.concat(F.lit("chunk_"), F.col("ordinal").cast("string")).alias("node_id"),
        F.when(grouped, F.concat(F.lit("group_"), group_of.cast("string"))).otherwise(F.lit("root"))
        .alias("parent_id"),
        F.when(grouped, 2).otherwise(1).alias("level"),
        F.col("ordinal").cast("int").alias("ordinal"), "raw_text",
        F.coalesce(summarize(F.col("raw_text")), F.lit("")).alias("summary"),
        _words(F.col("raw_text")).alias("terms"), "text_hash", grouped.alias("_grouped")).checkpoint()
    members = F.collect_list(F.struct("ordinal", "summary"))
    groups = (leaves.filter("_grouped")
              .groupBy("path", "text_hash", "parent_id")
              .agg(members.alias("_members"),
                   F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
              .select("path", F.col("parent_id").alias("node_id"), F.lit("root").alias("parent_id"),
                      F.lit(1).alias("level"),
                      F.regexp_extract("parent_id", r"(\d+)$", 1).cast("int").alias("ordinal"),
                      F.lit(None).cast("string").alias("raw_text"),
                      _summary_of(F.col("_members"), summarize).alias("summary"),
                      "terms", "text_hash").checkpoint())
    nodes = groups.unionByName(leaves.drop("_grouped"))
    top = (nodes.filter(F.col("parent_id") == "root").groupBy("path").agg(members.alias("_members"))
           .select("path", _summary_of(F.col("_members"), summarize).alias("summary")))
    root = reports.select("path", "text_hash").join(top, "path", "left").select(
        "path", F.lit("root").alias("node_id"), F.lit(None).cast("string").alias("parent_id"),
        F.lit(0).alias("level"), F.lit(0).alias("ordinal"), F.lit(None).cast("string").alias("raw_text"),
        F.coalesce("summary", F.lit("")).alias("summary"),
        F.array().cast("array<string>").alias("terms"), "text_hash")
    return root.unionByName(nodes)


def refresh_trees(reports: DataFrame, previous: DataFrame | None,
                  summarize: Summarizer | None = None) -> DataFrame:
    """Trees for ``reports``, reusing ``previous`` trees whose text is unchanged."""
    if previous is None:
        return build_trees(reports, summarize)
    current = reports.select("path", "text_hash")
    kept = previous.join(current, ["path", "text_hash"], "left_semi")
    changed = reports.join(previous.filter(F.col("node_id") == "root").select("path", "text_hash"),
                           ["path", "text_hash"], "left_anti")
    return kept.unionByName(build_trees(changed, summarize))


def _node_list(n: Column) -> Column:
    """``array<struct<id, parent>>`` of a tree over ``n`` chunks, root first."""
    leaf_ids = F.transform(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
                           lambda i: F.struct(F.concat(F.lit("chunk_"), i.cast("string")).alias("id"),
                                              F.when(n > FLAT_LIMIT, F.concat(
                                                  F.lit("group_"), F.floor(i / GROUP_SIZE).cast("string")))
                                              .otherwise(F.lit("root")).alias("parent")))
    group_ids = F.transform(F.sequence(F.lit(0), F.greatest(F.ceil(n / GROUP_SIZE).cast("int") - 1,
                                                             F.lit(0))),
                            lambda j: F.struct(F.concat(F.lit("group_"), j.cast("string")).alias("id"),
                                               F.lit("root").alias("parent")))
    root = F.array(F.struct(F.lit("root").alias("id"), F.lit(None).cast("string").alias("parent")))
    empty = F.array().cast("array<struct<id:string,parent:string>>")
    return F.concat(root, F.when(n > FLAT_LIMIT, group_ids).otherwise(empty),
                    F.when(n > 0, leaf_ids).otherwise(empty))


def child_lookup(reports: DataFrame) -> DataFrame:
    """Every (current node, target) pair of each tree plus target ``missing``.

    ``found`` is true when the target is the current node or a direct child.
    Node lists come from each report's chunk count, so no join is needed.
    The output grows with the square of a tree's size, so a tree's pairs are
    not built by one task: only the current nodes (one small row each) are
    spread over a fixed number of partitions, and each task rebuilds the
    target list from the chunk count.  The count is fixed because adaptive
    execution would otherwise merge those small shuffle blocks back into a
    few tasks.
    """
    n = F.col("_n")
    per_tree = reports.select("path", F.size("chunks").alias("_n"))
    cur = per_tree.select("path", "_n", F.explode(_node_list(n)).alias("cur"))
    parts = reports.sparkSession.sparkContext.defaultParallelism * 2
    spread = (cur.select("path", "_n", F.col("cur.id").alias("current"))
              .repartition(parts, "path", "current"))
    missing = F.array(F.struct(F.lit("missing").alias("id"), F.lit(None).cast("string").alias("parent")))
    pairs = spread.select("path", "current", F.explode(F.concat(_node_list(n), missing)).alias("t"))
    return pairs.select("path", "current", F.col("t.id").alias("target"),
                        ((F.col("t.id") == F.col("current"))
                         | F.coalesce(F.col("t.parent") == F.col("current"), F.lit(False))).alias("found"))


def children_table(nodes: DataFrame) -> DataFrame:
    """Children of every inner node, in order: ``path, node_id, children``."""
    return (nodes.filter(F.col("parent_id").isNotNull())
            .groupBy("path", F.col("parent_id").alias("node_id"))
            .agg(F.array_sort(F.collect_list(F.struct("ordinal", F.col("node_id").alias("id"),
                                                      "summary", "terms"))).alias("children")))


def node_metadata(nodes: DataFrame, reports: DataFrame) -> DataFrame:
    """Each node's ticker, depth and HTML tags as JSON; the root row carries the tree."""
    meta = nodes.join(reports.select("path", "symbol", "tags"), "path").select(
        "path", "node_id", "parent_id", "level",
        F.to_json(F.struct(F.col("symbol").alias("ticker"), F.col("level").alias("depth"),
                           F.col("tags"))).alias("metadata"))
    kids = children_table(nodes)
    level2 = (kids.select(F.col("path").alias("_p"), F.col("node_id").alias("_id"),
                          F.explode("children").alias("c"))
              .filter(F.col("_id") != "root")
              .groupBy("_p", "_id")
              .agg(F.array_sort(F.collect_list(F.struct(F.col("c.ordinal").alias("o"),
                                                        F.col("c.id").alias("node_id"),
                                                        F.col("c.summary").alias("summary"))))
                   .alias("leaves")))
    top = (kids.filter(F.col("node_id") == "root")
           .select("path", F.explode("children").alias("c"))
           .join(level2, (F.col("c.id") == F.col("_id")) & (F.col("path") == F.col("_p")), "left")
           .groupBy("path")
           .agg(F.array_sort(F.collect_list(F.struct(
               F.col("c.ordinal").alias("o"), F.col("c.id").alias("node_id"),
               F.col("c.summary").alias("summary"),
               F.coalesce(F.transform("leaves", lambda x: F.struct(x["node_id"], x["summary"])),
                          F.array().cast("array<struct<node_id:string,summary:string>>"))
               .alias("children")))).alias("kids")))
    root = nodes.filter(F.col("node_id") == "root").select("path", "summary")
    tree = top.join(root, "path").select("path", F.to_json(F.struct(
        F.lit("root").alias("node_id"), "summary",
        F.transform("kids", lambda k: F.struct(k["node_id"], k["summary"], k["children"]))
        .alias("children"))).alias("tree_json"))
    return (meta.join(tree, "path", "left")
            .withColumn("tree_json", F.when(F.col("node_id") == "root", F.col("tree_json"))))


def overlap_navigator(context: Column) -> Column:
    """Built-in navigator: move to the child whose text shares most words with the query.

    The words of all leaves below a child count, whatever its summary says.

    Ties go to the earliest child.  At a leaf it answers with the sentence of
    the leaf text sharing most words with the query; a node with neither
    children nor text is answered from memory.
    """
    q = _words(context["query"])

    def shared(words: Column) -> Column:
        return F.size(F.array_intersect(q, words))

    def score(text: Column) -> Column:
        return shared(_words(text))

    best_child = F.aggregate(
        context["children"], F.struct(F.lit("").alias("id"), F.lit(-1).alias("s")),
        lambda acc, c: F.when(shared(c["terms"]) > acc["s"],
                              F.struct(c["id"].alias("id"), shared(c["terms"]).alias("s")))
        .otherwise(acc))
    sentences = F.filter(F.split(F.coalesce(context["raw_text"], F.lit("")), r"(?<=[.!?])\s+"),
                         lambda s: F.trim(s) != "")
    best_sentence = F.aggregate(
        sentences, F.struct(F.lit("").alias("t"), F.lit(-1).alias("s")),
        lambda acc, s: F.when(score(s) > acc["s"], F.struct(s.alias("t"), score(s).alias("s")))
        .otherwise(acc))
    return (F.when(F.size(context["children"]) > 0,
                   F.concat(F.lit(NAVIGATE + " "), best_child["id"]))
            .when(F.size(sentences) > 0, F.concat(F.lit(ANSWER + " "), best_sentence["t"]))
            .otherwise(F.concat(F.lit(ANSWER + " "), F.coalesce(context["memory"], F.lit("")))))


def _between_markers(reply: Column, marker: str) -> Column:
    return F.regexp_replace(F.get(F.split(reply, marker), 1), r"(?U)^\s+|\s+$", "")


def decision(reply: Column) -> Column:
    """Classify a reply: ``answer`` (wins), ``navigate`` with a target, or ``error``.

    The payload is the stripped text between the marker's first and second
    occurrence, or to the end.
    """
    r = F.coalesce(reply, F.lit(""))
    kind = (F.when(r.contains(ANSWER), "answer").when(r.contains(NAVIGATE), "navigate")
            .otherwise("error"))
    return F.struct(kind.alias("kind"),
                    F.when(kind == "navigate", _between_markers(r, NAVIGATE)).alias("target"),
                    F.when(kind == "answer", _between_markers(r, ANSWER)).alias("answer"))


WALK_COLUMNS = ("query_id", "path", "query", "current", "visited", "memory", "status", "answer",
                "steps")


def start_walks(questions: DataFrame, nodes: DataFrame) -> DataFrame:
    """One walk per question at its report's root; no tree gives an error."""
    roots = nodes.filter(F.col("node_id") == "root").select(F.col("path").alias("_root_path"))
    q = questions.select("query_id", F.col("filing_path").alias("path"), F.col("text").alias("query"))
    joined = q.join(roots, q["path"] == roots["_root_path"], "left")
    has_tree = F.col("_root_path").isNotNull()
    return joined.select(
        "query_id", "path", "query", F.lit("root").alias("current"),
        F.array(F.lit("root")).alias("visited"), F.lit("").alias("memory"),
        F.when(has_tree, "active").otherwise("no_tree").alias("status"),
        F.when(~has_tree, F.lit("no tree for this filing")).alias("answer"),
        F.lit(0).alias("steps"))


def contexts(walks: DataFrame, nodes: DataFrame, children: DataFrame) -> DataFrame:
    """Navigation context of every active walk: query, node, memory, path, children."""
    active = walks.filter(F.col("status") == "active")
    node = nodes.select("path", F.col("node_id").alias("current"), "summary", "raw_text")
    kids = children.select("path", F.col("node_id").alias("current"), "children")
    ctx = active.join(node, ["path", "current"], "left").join(kids, ["path", "current"], "left")
    return ctx.withColumn("children", F.coalesce(
        "children", F.array().cast("array<struct<ordinal:int,id:string,summary:string,terms:array<string>>>"))) \
        .withColumn("context", F.struct(
            F.col("query"), F.col("current").alias("node_id"), "summary", "raw_text", "memory",
            F.array_join("visited", ", ").alias("visited_path"),
            F.transform("children", lambda c: F.struct(c["id"].alias("id"), c["summary"], c["terms"]))
            .alias("children")))


def step(walks: DataFrame, nodes: DataFrame, children: DataFrame, navigator: Navigator,
         round_no: int) -> tuple[DataFrame, DataFrame]:
    """One round: returns (new walks, trace rows of this round).

    The replies are checkpointed before anything reads them, so the navigator
    runs once per walk and round: the new walks and the trace are both
    projections of the same stored replies.
    """
    ensure_checkpoint_dir(walks.sparkSession)
    ctx = contexts(walks, nodes, children)
    replied = ctx.withColumn("reply", navigator(F.col("context"))).withColumn(
        "d", decision(F.col("reply"))).checkpoint()
    target = F.col("d.target")
    child_hit = F.filter("children", lambda c: c["id"] == target)
    found = (target == F.col("current")) | (F.size(child_hit) > 0)
    entering = F.size(child_hit) > 0
    moved_summary = F.try_element_at(child_hit, F.lit(1))["summary"]
    kind = F.col("d.kind")
    new = replied.select(
        "query_id", "path", "query",
        F.when((kind == "navigate") & found, target).otherwise(F.col("current")).alias("current"),
        F.when((kind == "navigate") & entering, F.concat("visited", F.array(target)))
        .otherwise(F.col("visited")).alias("visited"),
        F.when((kind == "navigate") & entering & target.startswith("chunk_"),
               F.concat_ws("\n", F.nullif(F.col("memory"), F.lit("")), moved_summary))
        .otherwise(F.col("memory")).alias("memory"),
        F.when(kind == "answer", "answered")
        .when((kind == "navigate") & found, "active")
        .otherwise("error").alias("status"),
        F.when(kind == "answer", F.col("d.answer"))
        .when((kind == "navigate") & ~found, F.concat(F.lit("unknown target: "), target))
        .when(kind == "error", F.lit("reply has no marker")).alias("answer"),
        (F.col("steps") + 1).alias("steps"))
    trace = replied.select("query_id", "path", F.lit(round_no).alias("round"), "context", "reply",
                           F.col("d").alias("decision"))
    done = walks.filter(F.col("status") != "active")
    return done.unionByName(new.select(*WALK_COLUMNS)), trace


def walk(spark: SparkSession, questions: DataFrame, nodes: DataFrame,
         navigator: Navigator | None = None, max_rounds: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Walk every question through its report tree; returns (final walks, trace).

    Rounds go on until no walk is open.  By default there are at most two per
    level of the deepest tree, so a navigator may stay on each node once; walks
    still open after ``max_rounds`` end with status ``max_steps``.
    The node table is first narrowed to the reports that questions ask about
    and checkpointed, so the rounds join the walks to those trees only and
    never rescan the nodes of unasked reports.
    """
    ensure_checkpoint_dir(spark)
    navigator = navigator or overlap_navigator
    asked = questions.select(F.col("filing_path").alias("path")).distinct()
    nodes = nodes.join(asked, "path", "left_semi").checkpoint()
    children = children_table(nodes).checkpoint()
    state = start_walks(questions, nodes).checkpoint()
    if max_rounds is None:
        max_rounds = 2 * ((nodes.agg(F.max("level")).first()[0] or 0) + 1)
    traces = []
    for r in range(1, max_rounds + 1):
        state, trace = step(state, nodes, children, navigator, r)
        state = state.checkpoint()
        traces.append(trace)
        if state.filter(F.col("status") == "active").isEmpty():
            break
    final = state.withColumn("status", F.when(F.col("status") == "active", "max_steps")
                             .otherwise(F.col("status")))
    all_trace = traces[0]
    for t in traces[1:]:
        all_trace = all_trace.unionByName(t)
    return final, all_trace
