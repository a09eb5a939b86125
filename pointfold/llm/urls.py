"""URL parsing and normalization, and extraction of alias URLs from HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pointfold.llm.expressions import ascii_lower, text_or_empty

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that identify the traffic source and never affect page content.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"

_IGNORED_MARKUP_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)|(?:/head|body)\b.*)"
)
_TAG_PATTERN = r"(?i)<(?:link|meta)\s[^<>]*>"
_CANONICAL_PATTERN = r"""(?is)^<link.*\srel\s*=\s*["']?canonical["'\s/>]"""
_REFRESH_PATTERN = r"""(?is)^<meta.*\shttp-equiv\s*=\s*["']?refresh["'\s/>]"""
_HREF_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]*)"""
_REFRESH_URL_PATTERN = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s>]*)"""


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return ascii_lower(F.regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, 1))


def path_of(url: Column) -> Column:
    """Return the path, from the end of the host up to ``?`` or ``#``. Empty if the URL is null or lacks ``://``."""
    return F.regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, 2)


def normalize_url(url: Column) -> Column:
    """Strip the scheme, default port, fragment and tracking parameters. Return null if there is no host."""
    host = F.regexp_replace(extract_host(url), r":(80|443)\z", "")
    path = F.coalesce(F.nullif(path_of(url), F.lit("")), F.lit("/"))
    params = F.split(F.regexp_extract(url, _URL_PARTS_PATTERN, 3), "&")
    query = F.array_join(
        F.filter(
            params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
        ),
        "&",
    )
    return F.when(host != "", F.concat(host, path, F.lit("?"), query))


def extract_aliases(url: Column, html: Column) -> Column:
    """Return the absolute target URLs of the canonical links and meta refresh redirects in a page's head.

    Comments, scripts and the body are ignored because they may contain user-generated content.
    """
    tags = F.regexp_extract_all(
        F.regexp_replace(text_or_empty(html), _IGNORED_MARKUP_PATTERN, ""),
        F.lit(_TAG_PATTERN),
        0,
    )

    def extract_target(tag: Column) -> Column:
        canonical = F.when(
            tag.rlike(_CANONICAL_PATTERN), F.regexp_extract(tag, _HREF_PATTERN, 1)
        )
        target = canonical.when(
            tag.rlike(_REFRESH_PATTERN), F.regexp_extract(tag, _REFRESH_URL_PATTERN, 1)
        )
        return F.replace(target, F.lit("&amp;"), F.lit("&"))

    targets = F.filter(F.transform(tags, extract_target), lambda target: target != "")
    return F.transform(targets, lambda target: resolve_url(url, target))


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base`` to an absolute URL."""
    origin = F.regexp_extract(base, r"^[^/?#]*//[^/?#]*", 0)
    base_dir = F.coalesce(
        F.nullif(F.regexp_extract(path_of(base), r"(?s)^.*/", 0), F.lit("")), F.lit("/")
    )
    root_relative = F.when(link.startswith("/"), link).otherwise(
        F.concat(base_dir, link)
    )
    path, suffix = (
        F.regexp_extract(root_relative, r"(?s)^/([^?#]*)(.*)", group)
        for group in (1, 2)
    )
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.substring_index(base, "//", 1), link))
        .when(link.startswith("#"), F.concat(F.substring_index(base, "#", 1), link))
        .when(link.startswith("?"), F.concat(origin, path_of(base), link))
        .otherwise(F.concat(origin, _remove_dot_segments(path), suffix))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.when(segment == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
        return parent.when(segment == ".", acc).otherwise(
            F.concat(acc, F.lit("/"), segment)
        )

    segments = F.split(F.regexp_replace(path, r"(^|/)\.\.?\z", "$0/"), "/")
    return F.aggregate(segments, F.lit(""), apply_segment)
