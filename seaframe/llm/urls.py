"""Allow and block URLs by rules, and carry the decisions over to their aliases.

A page that redirects to another address, or names it as its canonical address, is an alias of it. Aliases are
the connected components of these links. A block that a rule gives to one address holds for all of them, unless
a rule explicitly allows one. A page's own rule always comes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seaframe.llm.components import connected_components
from seaframe.llm.tasks import staged

_URL = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"
#: Parts of a page that hold no link tags of its own.
_HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|noscript|template|textarea|title)\b.*?(?:</\1\s*>|\z)"
_TAG = r"""(?i)(<(?:link|meta|base)\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+>)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Top-level domains and sites that the corpus takes or leaves: host, start of the path, verdict.
CORPUS_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z lower-cased; empty for anything that is no URL."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path without query and fragment; empty for anything that is no URL."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def address_of(url: Column) -> Column:
    """The URL without scheme and fragment, which lead to the same page; null without a host."""
    path, host = path_of(url), host_of(url)
    query = F.coalesce(F.regexp_extract(url, _URL, 3), F.lit(""))
    return F.when(host != "", F.concat(host, F.when(path == "", "/").otherwise(path), query))


def _attribute(tag: Column, name: str) -> Column:
    pattern = rf"""(?i)[\s"'/]{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))"""
    value = F.concat(*[F.regexp_extract(tag, pattern, k) for k in (1, 2, 3)])
    return F.trim(F.replace(value, F.lit("&amp;"), F.lit("&")))


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` segments carried out."""
    start = F.array(F.lit(""))
    steps = F.filter(F.split(F.concat(path, F.when(path.rlike(r"/\.\.?$"), "/").otherwise("")), "/"),
                     lambda part, i: (i > 0) & (part != "."))
    walked = F.aggregate(steps, start, lambda seen, part: F.when(
        part == "..", F.slice(seen, F.lit(1), F.greatest(F.size(seen) - 1, F.lit(1)))).otherwise(
        F.concat(seen, F.array(part))))
    return F.when(path.contains("/."), F.array_join(walked, "/")).otherwise(path)


def resolved(base: Column, link: Column) -> Column:
    """The whole URL that ``link`` names on the page ``base``; null if it names no web address."""
    at = F.concat(F.lit("http://"), host_of(base))
    path = F.regexp_extract(link, r"^([^?#]*)", 1)
    rest = F.substring(link, F.length(path) + 1, F.length(link))
    folder = F.regexp_extract(path_of(base), r"(?s)^(.*/)", 1)
    return (F.when(link.rlike(r"(?i)^https?://"), link)
            .when(link.startswith("//"), F.concat(F.lit("http:"), link))
            .when(link.rlike(r"(?i)^(#|$|[a-z][a-z0-9+.-]*:)"), None)
            .when(link.startswith("?"), F.concat(at, path_of(base), link))
            .when(link.startswith("/"), F.concat(at, _without_dots(path), rest))
            .otherwise(F.concat(at, _without_dots(F.concat(
                F.when(folder == "", "/").otherwise(folder), path)), rest)))


def declared_links(pages: DataFrame, url_column: str, html_column: str) -> DataFrame:
    """``source`` and ``target`` URLs of the canonical links and refresh redirects that pages declare.

    Tags in comments, scripts and the like don't count, nor do pages whose html or URL is null.
    """
    own = pages.select(F.col(url_column).alias("source"), F.col(html_column).alias("html"))
    own = own.where(F.col("html").rlike("(?i)canonical|refresh"))
    tags = own.select("source", F.regexp_extract_all(
        F.regexp_replace("html", _HIDDEN, " "), F.lit(_TAG), 1).alias("tags"))
    bases = F.filter(F.transform("tags", lambda tag: F.when(tag.rlike(r"(?i)^<base\b"), _attribute(tag, "href"))),
                     lambda href: href != "")
    tag = F.col("tag")
    canonical = tag.rlike(r"(?i)^<link\b") & _attribute(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)")
    refresh = tag.rlike(r"(?i)^<meta\b") & (F.lower(_attribute(tag, "http-equiv")) == "refresh")
    aim = F.regexp_extract(_attribute(tag, "content"), r"""(?i)^[\d.\s]*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)""", 1)
    links = (tags.select("source", F.get(bases, F.lit(0)).alias("base"), F.explode("tags").alias("tag"))
             .select("source", F.coalesce(resolved(F.col("source"), F.col("base")), "source").alias("base"),
                     F.when(canonical, _attribute(tag, "href")).when(refresh, F.trim(aim)).alias("link"))
             .where("link is not null"))
    return links.select("source", resolved(F.col("base"), F.col("link")).alias("target")).where(
        "source is not null and target is not null")


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules written out in code as a table of ``host``, ``path`` and ``verdict``."""
    rows = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _decided(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule and its verdict for each different ``host`` and ``path`` that has one."""
    known = rules.select(F.col("host").alias("_host"), F.col("path").alias("_path"), "verdict").where(
        "_host <> '' and _path is not null")
    # Only as many labels at the end of a host name can match as the longest rule has.
    most = known.agg(F.max(F.size(F.split("_host", r"\.")))).first()[0] or 0
    endings = [F.substring_index("host", ".", -n) for n in range(1, most + 1)]
    tried = places.where("host <> ''").select("host", "path").distinct().withColumn(
        "_host", F.explode(F.array_distinct(F.array(*endings)) if endings else F.array().cast("array<string>")))
    fitting = tried.join(known, "_host").where(F.col("path").startswith(F.col("_path")))
    rule = F.concat("_host", "_path")
    order = F.struct(F.length(rule), F.length("_host"), F.col("verdict") == "allow")
    best = fitting.groupBy("host", "path").agg(F.max_by(F.struct(rule.alias("rule"), "verdict"), order).alias("_rule"))
    return best.select("host", "path", "_rule.rule", "_rule.verdict")


def blocked_aliases(links: DataFrame, rules: DataFrame) -> DataFrame:
    """``address`` of every end of a link whose group of aliases is blocked."""
    ends = links.select(address_of(F.col("source")).alias("a"), address_of(F.col("target")).alias("b"))
    groups = staged(connected_components(ends.where("a is not null and b is not null")), "aliases")
    url = F.concat(F.lit("://"), "node")
    members = groups.select("node", "component", host_of(url).alias("host"), path_of(url).alias("path"))
    judged = members.join(_decided(members, rules), ["host", "path"])
    blocked = (judged.groupBy("component").agg(F.max(F.col("verdict") == "allow").alias("allowed"))
               .where("not allowed").select("component"))
    return groups.join(blocked, "component").select(F.col("node").alias("address")).distinct()


def judge_urls(pages: DataFrame, id_columns: list[str], url_column: str, rules: DataFrame,
               links: DataFrame) -> DataFrame:
    """``id_columns`` with ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rules`` (host, path, verdict) hold for a host and its subdomains where the path starts with the rule's. The
    longest rule wins (ties: the one with the longer host, then allow). ``links`` (source, target) are redirects
    and canonical links as URLs, from ``declared_links`` or a crawler's log. Pages without a rule are blocked if
    an alias is blocked and none is explicitly allowed; all others, those without a URL too, are allowed.
    Repeated rows each get their verdict, and empty tables are allowed everywhere.
    """
    url = F.col(url_column)
    keyed = pages.select(F.struct(*id_columns).alias("_ids"), host_of(url).alias("host"), path_of(url).alias("path"),
                         address_of(url).alias("address"))
    aliases = staged(blocked_aliases(links, rules), "blocked").withColumn("blocked", F.lit(True))
    found = keyed.join(_decided(keyed, rules), ["host", "path"], "left").join(aliases, "address", "left")
    verdict = F.coalesce("verdict", F.when(F.col("blocked"), "block").otherwise("allow"))
    ids = [F.col("_ids")[name].alias(name) for name in id_columns]
    return found.select(*ids, "host", "path", "rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the URL of every page by the corpus rules and the links that pages declare."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    links = declared_links(pages, "url", "html")
    return judge_urls(pages, ["page_id"], "url", rule_table(spark, CORPUS_RULES), links)
