"""URL filters: given rules first, then templates of paths learned per host.

The paths of a host form a tree of segments.  Segments that vary (numbers, mixed
letters and digits, or too many different ones in one place) become wildcards, so
``/en/1234`` and ``/en/77.html`` share the template ``/en/*``.  This is decided level by
level, so ``/shop/ads/*`` and ``/shop/items/*`` stay apart whatever their last segments.
Branches of one place whose labelled shares don't differ measurably are merged: they
lean on each other before they lean on the place they stand in.  A template is blocked
when its smoothed share of bad labels is over the limit.

A null url, or one without ``://``, has an empty host and path and matches no rule; all
such urls share one template.  Repeated rows count as often as they stand there.  A table
without rows gives one without rows.  Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgepoint.session import stored

MAX_BRANCHES = 50  # different segments in one place of the tree, beyond which they are a variable
LEVELS = 8  # segments of a template; any deeper ones are one wildcard together
PRIOR_SHARE = 0.2  # share of bad urls that is assumed where there are no labels
PRIOR_WEIGHT = 5.0  # labels that the assumed share counts for in every template
BLOCK_FROM = 0.5  # smoothed share of bad labels that blocks a template
ALIKE = 1.64  # standard errors between the shares of branches that are merged, at most
MOST_BROADCAST_BYTES = 64 << 20  # size of the table of templates, up to which every task gets all of it
BAD_WORDS = ("ads", "adserver", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "loans", "pills",
             "poker", "porn", "slots", "spam", "viagra", "warez", "xxx")
LEAST_WORDS = 20  # words of a page that has content
MOST_SYMBOLS = 0.1  # share of symbols in the text of a page that has content


def with_host_and_path(urls: DataFrame, column: str = "url") -> DataFrame:
    """``urls`` with ``host`` (A-Z lower-cased) and ``path``, both empty when there is no ``://``."""
    rest = F.regexp_extract(F.coalesce(column, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return (urls.withColumn("host", F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
            .withColumn("path", F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)))


def matching_rule(rules: list[tuple[str, str]]) -> Column:
    """(verdict, rule) of the longest rule that fits ``host`` and ``path``, else null.

    A rule is (allow or block, host/path): it fits the host and its subdomains if the
    path starts with the rule's.  Of equally long rules the first wins.
    """
    out = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in reversed(sorted(rules, key=lambda r: -len(r[1]))):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        out = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(out)
    return out


def looks_bad(html: str = "html", url: str = "url") -> Column:
    """1 for a page that is not worth reading, else 0: its url has a telling word, or it has few words or many symbols.

    A null ``html`` gives no label unless the url has such a word.
    """
    text = F.regexp_replace(html, r"(?is)<(script|style|nav)\b.*?</\1>|<!--.*?-->|<[^>]*>|&[a-z]+;", " ")
    words = F.size(F.split(F.trim(F.regexp_replace(text, r"\s+", " ")), " "))
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    named = F.arrays_overlap(F.split(F.lower(F.coalesce(url, F.lit(""))), "[^a-z0-9]+"), F.array(*map(F.lit, BAD_WORDS)))
    return F.when(named, 1).when(F.col(html).isNotNull(), ((words < LEAST_WORDS) | (symbols > MOST_SYMBOLS * F.length(text))).cast("int"))


def _form() -> Column:
    """The segments of ``path``, with a wildcard for those that vary by their looks and for all below the last level."""
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    plain = F.transform(segments, lambda s: F.when(s.rlike(r"[0-9*]") | (F.length(s) > 40), "*").otherwise(s))
    return F.when(F.size(plain) > LEVELS, F.concat(F.slice(plain, 1, LEVELS), F.array(F.lit("**")))).otherwise(plain)


def _place(column: str, depth: int) -> Column:
    """The first ``depth`` segments of a template as text."""
    return F.array_join(F.slice(column, 1, depth), "/")


def generalise(forms: DataFrame, max_branches: int = MAX_BRANCHES) -> DataFrame:
    """``forms`` (host, form and others) with ``template``: the form with a wildcard where a place has too many segments.

    Each level is counted after those above it are settled.
    """
    out = forms.withColumn("template", F.col("form"))
    for depth in range(forms.agg(F.coalesce(F.max(F.size("form")), F.lit(0))).first()[0]):
        here = out.where(F.size("template") > depth).select("host", _place("template", depth).alias("_place"), F.get("template", F.lit(depth)).alias("_segment"))
        wide = (here.distinct().groupBy("host", "_place").count().where(F.col("count") > max_branches)
                .select("host", "_place", F.lit(True).alias("_wide")))
        starred = F.concat(F.slice("template", 1, depth), F.array(F.lit("*")), F.slice("template", depth + 2, LEVELS + 1))
        out = stored(out.withColumn("_place", _place("template", depth)).join(wide, ["host", "_place"], "left")
                     .withColumn("template", F.when(F.col("_wide") & (F.size("template") > depth), starred).otherwise(F.col("template")))
                     .drop("_place", "_wide"), "url-templates")
    return out


def judge_templates(templates: DataFrame, prior_share: float = PRIOR_SHARE, prior_weight: float = PRIOR_WEIGHT,
                    alike: float = ALIKE) -> DataFrame:
    """(host, template, bad_share) from rows of (host, template, n, n_bad): labels, and bad ones among them.

    What is expected of a branch comes from the labels beside it: first those of the branches merged
    with it, then those of the others in its place, then what is expected of that place.
    """
    leaning = lambda bad, n, towards: (bad + prior_weight * towards) / (n + prior_weight)
    total = [F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad")]
    leaves = templates.groupBy("host", "template").agg(*total)
    deepest = leaves.agg(F.coalesce(F.max(F.size("template")), F.lit(0))).first()[0]
    above = leaves.groupBy("host").agg(*total).select("host", F.lit("").alias("_place"), F.col("n").alias("_n"), F.col("n_bad").alias("_n_bad"), F.lit(prior_share).alias("_expected"))
    # One more level than there are segments: an empty segment stands for the paths that end in a place.
    for depth in range(deepest + 1):
        place, segment = _place("template", depth), F.coalesce(F.get("template", F.lit(depth)), F.lit(""))
        branches = (leaves.where(F.size("template") >= depth).groupBy("host", place.alias("_place"), segment.alias("_segment")).agg(*total)
                    .withColumn("_share", (F.col("n_bad") + 0.5) / (F.col("n") + 1))
                    .withColumn("_error", F.col("_share") * (1 - F.col("_share")) / (F.col("n") + 1)))
        # Branches in order of their share: a new group starts where the step is more than chance explains.
        by_share = Window.partitionBy("host", "_place").orderBy("_share", "_segment")
        step = F.col("_share") - F.lag("_share").over(by_share) > alike * F.sqrt(F.col("_error") + F.lag("_error").over(by_share))
        together = Window.partitionBy("host", "_place", "_group")
        merged = (branches.withColumn("_new", F.coalesce(step, F.lit(False)).cast("int")).withColumn("_group", F.sum("_new").over(by_share))
                  .withColumn("_group_n", F.sum("n").over(together)).withColumn("_group_bad", F.sum("n_bad").over(together)))
        beside = leaning(F.col("_n_bad") - F.col("_group_bad"), F.col("_n") - F.col("_group_n"), F.col("_expected"))
        expected = leaning(F.col("_group_bad") - F.col("n_bad"), F.col("_group_n") - F.col("n"), beside)
        below = stored(merged.join(above, ["host", "_place"]).select("host", "_place", "_segment", "n", "n_bad", expected.alias("_expected")), "url-branches")
        ends = below.where("_segment = ''").select("host", F.col("_place").alias("_path"), leaning(F.col("n_bad"), F.col("n"), F.col("_expected")).alias("bad_share"))
        judged = ends if depth == 0 else judged.unionAll(ends)
        above = below.where("_segment != ''").select(
            "host", (F.concat("_place", F.lit("/"), "_segment") if depth else F.col("_segment")).alias("_place"),
            F.col("n").alias("_n"), F.col("n_bad").alias("_n_bad"), "_expected")
    return judged.select("host", F.concat(F.lit("/"), "_path").alias("template"), "bad_share")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], bad: Column | None = None, column: str = "url",
               max_branches: int = MAX_BRANCHES, block_from: float = BLOCK_FROM) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``template``, ``bad_share`` and ``verdict`` (allow or block).

    A rule decides the urls that it fits.  ``bad`` (1 or 0 per row, null for no label) labels
    urls for the templates; where it is null or not given, the verdict of a rule is the label.
    Columns of ``pages`` with the names of the added ones are replaced.
    """
    added = ("host", "path", "rule", "template", "bad_share", "verdict")
    own = [c for c in pages.columns if c not in added]
    labelled = pages.withColumn("_bad", bad if bad is not None else F.lit(None).cast("int")).drop(*added)
    ruled = with_host_and_path(labelled, column).withColumn("_ruled", matching_rule(rules)).withColumn("_form", _form())
    by_rule = F.when(F.col("_ruled.verdict") == "block", 1).when(F.col("_ruled.verdict") == "allow", 0)
    label = F.coalesce("_bad", by_rule)
    forms = stored(ruled.groupBy("host", F.col("_form").alias("form")).agg(
        F.count(label).alias("n"), F.coalesce(F.sum(label), F.lit(0)).alias("n_bad")), "url-forms")
    general = generalise(forms, max_branches)
    known = stored(general.withColumn("template", F.concat(F.lit("/"), F.array_join("template", "/")))
                   .join(judge_templates(general), ["host", "template"]).select("host", F.col("form").alias("_form"), "template", "bad_share"), "url-shares")
    size = known.agg(F.sum(F.octet_length("host") + F.octet_length(F.array_join("_form", "/")) + F.octet_length("template") + 100)).first()[0] or 0
    learned = F.when(F.col("bad_share") >= block_from, "block").otherwise("allow")
    return ruled.join(F.broadcast(known) if size <= MOST_BROADCAST_BYTES else known, ["host", "_form"]).select(
        *[F.col(f"`{c}`") for c in own], "host", "path", F.col("_ruled.rule").alias("rule"), "template", "bad_share",
        F.coalesce("_ruled.verdict", learned).alias("verdict"))
