"""URL filter by path templates and their labelled purity, in DataFrame operations only.

Written rules decide the urls they fit. For the others, every host's paths form
a tree of templates: segments that vary (numbers, long or coded names, and names
too rare at their place in the host) become wildcards. Urls that the rules decide, or
whose host carries an unwanted term, are the labels. At every level of the tree,
sibling branches whose shares of unwanted labels do not differ significantly are
merged. A template is rejected if its purity, the share of unwanted labels
smoothed towards the branch above, reaches a threshold. The branch above counts
its pages without a label as wanted, and a template without labels takes its share.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words in host names that mark unwanted sites.
UNWANTED_TERMS = ("adult", "bets", "casino", "gambling", "porn", "spam", "viagra", "warez", "xxx")
VARIABLE = r"[0-9]|^.{25,}$|^[^\p{L}]*$"
WILDCARD = "*"


def url_host(url: Column) -> Column:
    """Between the first `://` and the next `/`, `?`, `#` or the end, A-Z lower-cased; empty without `://` or url."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without `://` or url."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct of the longest rule (host, path, verdict) that fits, with its text and verdict; null if none does."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda rule: len(rule[0] + rule[1])):
        fits = (F.concat(F.lit("."), host).endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        chosen = F.when(fits, found).otherwise(chosen)
    return chosen


def merged_siblings(nodes: DataFrame) -> DataFrame:
    """`nodes` (host, depth, parent, node, labels, bad, pages) with the sums over the siblings merged with each.

    Siblings are ordered by their share of bad labels and parted where two
    neighbouring shares differ by over two standard errors. Those without labels
    are merged with each other only. own is the node's number of pages before that.
    """
    siblings = ["host", "depth", "parent"]
    in_order = Window.partitionBy(*siblings).orderBy("share", "node")
    nodes = nodes.withColumn("share", F.try_divide("bad", "labels"))
    nodes = nodes.withColumn("alike", F.sum("labels").over(Window.partitionBy(*siblings, "share")))
    nodes = nodes.withColumns({"share_before": F.lag("share").over(in_order), "alike_before": F.lag("alike").over(in_order)})
    both = F.col("alike") + F.col("alike_before")
    pooled = (F.col("share") * F.col("alike") + F.col("share_before") * F.col("alike_before")) / F.nullif(both, F.lit(0))
    error = F.sqrt(F.greatest(pooled * (1 - pooled), F.lit(0.0)) * (F.try_divide(F.lit(1), "alike")
                                                                    + F.try_divide(F.lit(1), "alike_before")))
    parted = F.when(F.col("share_before").isNull(), F.col("share").isNotNull()).otherwise(
        F.col("share") - F.col("share_before") > 2 * error)
    nodes = nodes.withColumn("parted", parted.cast("int")).withColumn("branch", F.sum("parted").over(in_order))
    merged = Window.partitionBy(*siblings, "branch")
    return nodes.select("host", "depth", "node", F.col("pages").alias("own"), *[F.sum(name).over(merged).alias(name) for name in ("labels", "bad", "pages")])


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], unwanted_terms: Sequence[str] = UNWANTED_TERMS,
               min_purity: float = 0.5, smoothing: float = 4.0, min_share: float = 0.02) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, template and purity.

    `rules` are (host, path, 'allow' or 'block'). verdict is the rule's, or
    'block' where the host carries an unwanted term or the template's purity is
    at least `min_purity`, else 'allow'.
    `smoothing` is the number of labels that the level above counts for, and a
    path segment needs `min_share` of the host's pages at its depth to keep its
    name in a template. Null or malformed urls have empty host and path and are
    judged like the pages of one host. Repeated page_ids all appear.
    """
    url = F.col("url")
    judged = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    judged = judged.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    # Digits and codes vary by their shape alone, so most urls of a host fold into few shapes before any shuffle.
    segments = F.split(F.regexp_replace("path", "^/|/$", ""), "/")
    shape = F.transform(segments, lambda s: F.when(s.rlike(VARIABLE) & (s != ""), WILDCARD).otherwise(s))
    judged = judged.withColumn("shape", F.array_join(shape, "/"))
    unwanted = F.col("host").rlike("|".join(unwanted_terms)) if unwanted_terms else F.lit(False)
    label = F.when(F.col("fit").isNotNull(), F.col("fit.verdict") == "block").when(unwanted, True)
    shapes = judged.groupBy("host", "shape").agg(F.count(F.lit(1)).alias("pages"), F.count(label).alias("labels"),
                                                 F.count_if(label).alias("bad"))

    # Names that few pages of the host share at their depth vary too.
    names = shapes.select("host", "pages", F.posexplode(F.split("shape", "/")).alias("depth", "name"))
    by_name = names.groupBy("host", "depth", "name").agg(F.sum("pages").alias("pages"))
    at_depth = by_name.groupBy("host", "depth").agg(F.sum("pages").alias("all_pages"))
    kept = (by_name.join(at_depth, ["host", "depth"]).where(F.col("pages") >= min_share * F.col("all_pages"))
            .select("host", "depth", "name", F.lit(True).alias("kept")))
    parts = shapes.select("host", "shape", F.posexplode(F.split("shape", "/")).alias("depth", "name"))
    part = F.struct("depth", F.when(F.col("kept"), F.col("name")).otherwise(WILDCARD).alias("name"))
    templates = (parts.join(kept, ["host", "depth", "name"], "left").groupBy("host", "shape")
                 .agg(F.array_join(F.transform(F.sort_array(F.collect_list(part)), lambda p: p["name"]), "/")
                      .alias("template")))
    shapes = shapes.join(templates, ["host", "shape"])

    branches = shapes.groupBy("host", "template").agg(F.sum("labels").alias("labels"), F.sum("bad").alias("bad"),
                                                         F.sum("pages").alias("pages"))
    # Every beginning of a template is a node of its host's tree; the empty one is the host itself.
    parts = F.split("template", "/")
    level = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.xxhash64(F.slice(parts, F.lit(1), n)).alias("node"),
        F.xxhash64(F.slice(parts, F.lit(1), F.greatest(n - 1, F.lit(0)))).alias("parent")))
    levels = branches.select("*", F.explode(level).alias("level")).select("host", "template", "labels", "bad", "pages", "level.*")
    nodes = levels.groupBy("host", "depth", "parent", "node").agg(
        *[F.sum(name).alias(name) for name in ("labels", "bad", "pages")])
    above = (levels.select("host", "template", "depth", "node").join(merged_siblings(nodes), ["host", "depth", "node"])
             .groupBy("host", "template").agg(F.sort_array(F.collect_list(F.struct("depth", "own", "labels", "bad", "pages")))
                  .alias("above")))
    # Terms only label unwanted hosts, so over all hosts a page without a label counts as wanted.
    overall = branches.agg(F.coalesce(F.try_divide(F.sum("bad"), F.sum("pages")), F.lit(0.0)).alias("prior"))

    def descend(so_far: Column, node: Column) -> Column:
        bad = node["bad"] + smoothing * so_far["prior"]
        purity = F.when(node["labels"] > 0, bad / (node["labels"] + smoothing)).otherwise(so_far["prior"])
        fork = F.struct(node["own"].alias("own"), (bad / (node["pages"] + smoothing)).alias("prior"), purity.alias("purity"))
        # A node with all pages of the one above is the same branch.
        return F.when(node["own"] == so_far["own"], so_far).otherwise(fork)

    start = F.struct(F.lit(0).cast("bigint").alias("own"), "prior", F.col("prior").alias("purity"))
    rated = above.join(F.broadcast(overall)).select(  # one row
        "host", "template", F.aggregate("above", start, descend)["purity"].alias("purity"))

    verdicts = shapes.select("host", "shape", "template").join(rated, ["host", "template"])
    by_purity = F.when(unwanted | (F.col("purity") >= min_purity), "block").otherwise("allow")
    return (judged.join(verdicts, ["host", "shape"])
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", by_purity).alias("verdict"), "template", "purity"))
