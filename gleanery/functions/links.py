"""SQL builders that resolve links against a base URL, following RFC 3986, section 5.2.

Captures are matched by exact URL, so resolved links must preserve the site's original form,
including empty queries, fragments and path segments.
"""

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*+:"
_ORIGIN = f"{_SCHEME}(?://[^/?#]*+)?"


def parse_base_url(url: str) -> str:
    """Return a struct of URL prefixes for resolving links. All are empty if there is no scheme."""
    prefix_patterns = dict(
        scheme=_SCHEME,
        origin=_ORIGIN,
        folder=f"{_ORIGIN}(?:[^?#]*/)?",
        path=f"{_ORIGIN}[^?#]*+",
        query=f"{_ORIGIN}[^#]*+",
    )
    url_or_empty = f"coalesce({url}, '')"
    fields = (
        f"regexp_extract({url_or_empty}, '^{pattern}', 0) AS {name}"
        for name, pattern in prefix_patterns.items()
    )
    return f"struct({', '.join(fields)})"


def resolve_hrefs(base: str, hrefs: str) -> str:
    """Resolve an array of ``hrefs`` to absolute URLs, given a ``base`` from ``parse_base_url``."""
    root_slash = (
        f"if({base}.folder = {base}.origin AND {base}.origin != {base}.scheme, '/', '')"
    )
    joined_url = f"""CASE
        WHEN link RLIKE '^{_SCHEME}' THEN ''
        WHEN startswith(link, '//') THEN {base}.scheme
        WHEN startswith(link, '/') THEN {base}.origin
        ELSE {base}.folder || {root_slash} END || link"""
    absolute_url = f"""CASE
        WHEN left(link, 1) IN ('', '#') THEN {base}.query || link
        WHEN startswith(link, '?') THEN {base}.path || link
        ELSE transform(array({joined_url}), whole -> {_remove_dot_segments("whole")})[0] END"""
    trimmed_hrefs = rf"transform({hrefs}, link -> btrim(link, ' \t\n\u000C\r'))"
    return f"if({base}.scheme = '', {hrefs}, transform({trimmed_hrefs}, link -> {absolute_url}))"


def _remove_dot_segments(url: str) -> str:
    url_pattern = f"(?s)({_ORIGIN})([^?#]*+)(.*)"
    origin, path, suffix = (
        f"regexp_extract({url}, '{url_pattern}', {group})" for group in (1, 2, 3)
    )
    terminated_path = rf"regexp_replace({path}, r'/\.\.?\z', '$0/')"
    segments = f"""aggregate(split({terminated_path}, '/'), cast(array() AS array<string>), (kept, step) -> CASE
        WHEN size(kept) = 0 OR step NOT IN ('.', '..') THEN array_append(kept, step)
        WHEN step = '..' THEN slice(kept, 1, greatest(size(kept) - 1, 1))
        ELSE kept END)"""
    return f"if(contains({url}, '/.'), {origin} || array_join({segments}, '/') || {suffix}, {url})"
