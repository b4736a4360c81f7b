"""SQL builders that query a page outline by CSS selector and extract text and links.

An element is represented by its serialized nodes, from just after its start tag through its end
tag, so it can serve as the scope of another query. Each function takes and returns a SQL expression
and propagates nulls. See ``markup`` for the node format.
"""

_WHITESPACE = r"\p{IsWhite_Space}"
_LINE_BOUNDARY = r"[()](?:br|div|h[1-6]|li|p|tr) \d++;"
# The rest of a node. In Java, this atomic group is much faster than a possessive or lazy quantifier.
_NODE_BODY = "(?>[^<]*)"
# These match the rest of the element whose ID the enclosing pattern captured as group 1.
_END_TAG = r"\)[^ <]+ \1"
_CONTENT_AND_END_TAG = rf"((?:<(?!{_END_TAG}){_NODE_BODY})*+<{_END_TAG})"


def select_all(scope: str, selector: str) -> str:
    """Return an array of all matches in ``scope``, in document order, including nested matches."""
    scope, start_pattern = _resolve_selector(scope, selector)
    return f"regexp_extract_all({scope}, {_regex_literal(f'{start_pattern}(?={_CONTENT_AND_END_TAG})')}, 2)"


def first(scope: str, selector: str) -> str:
    """Return the first match in ``scope``, or null if there is none."""
    return _extract_first(*_resolve_selector(scope, selector))


def select_first_cell(row: str, classes: str, after_classes: str | None = None) -> str:
    """Return the first ``td`` whose class attribute is exactly ``classes``.

    If ``after_classes`` is given, search only after the first cell with that class attribute.
    """
    cell_template = r"<\(td (\d+;)(?=<\.\Q{}\E<)"
    if not after_classes:
        return _extract_first(row, cell_template.format(classes))
    skip_template = rf"(?:<(?!\(td \d+;<\.\Q{{}}\E<){_NODE_BODY})*+"
    prefix_pattern = rf"\A{skip_template.format(after_classes)}<{_NODE_BODY}{skip_template.format(classes)}"
    return _extract_first(row, prefix_pattern + cell_template.format(classes))


def href(element: str) -> str:
    """Return the element's ``href``, or an empty string if it has none."""
    pattern = _regex_literal(rf"\A(?:<\.{_NODE_BODY})?<@([^<]*)")
    return _unescape_text(f"regexp_extract({element}, {pattern}, 1)")


def raw_text(element: str) -> str:
    """Concatenate all text nodes unchanged, with no separator."""
    return _unescape_text(_regexp_replace_sql(element, '<(?:"|[^<]*)'))


def stripped_text(element: str) -> str:
    """Trim each text node and concatenate them with no separator."""
    trailing_whitespace = f"{_WHITESPACE}(?<!{_WHITESPACE}{{2}}){_WHITESPACE}*+(?=<)"
    return _unescape_text(
        _regexp_replace_sql(
            element, f'<(?:"{_WHITESPACE}*|[^<]*)|{trailing_whitespace}'
        )
    )


def own_text(element: str) -> str:
    """Like ``stripped_text``, but without the text of child elements."""
    return stripped_text(
        _regexp_replace_sql(element, rf"<\([^ <]+ (\d+;){_CONTENT_AND_END_TAG}")
    )


def rendered_text(element: str) -> str:
    """Return the text as rendered, with whitespace collapsed and one line per block element."""
    with_boundaries = _regexp_replace_sql(element, f'<(?:"|(?!{_LINE_BOUNDARY})[^<]*)')
    collapsed = _regexp_replace_sql(
        with_boundaries, f"{_WHITESPACE}(?:{_WHITESPACE}+|(?<! ))", " "
    )
    lines = _regexp_replace_sql(collapsed, f" ?(?:<{_LINE_BOUNDARY} ?)++", r"\n")
    return _unescape_text(rf"btrim({lines}, ' \n')")


def _resolve_selector(scope: str, selector: str) -> tuple[str, str]:
    """Return the scope narrowed by the ancestor steps, and the last step's start tag pattern."""
    *ancestor_patterns, target_pattern = map(_start_tag_pattern, selector.split())
    for pattern in ancestor_patterns:
        scope = f"array_join(regexp_extract_all({scope}, {_regex_literal(pattern + _CONTENT_AND_END_TAG)}, 2), '')"
    return scope, target_pattern


def _start_tag_pattern(step: str) -> str:
    """Build the start tag regex for one selector step.

    The tag name stays outside the capture group, because Java only optimizes the search when the
    pattern has a long literal prefix.
    """
    tag_name, *classes = step.split(".")
    class_lookaheads = "".join(
        rf"(?=<\.(?:[^<]*\s)?{class_name}[\s<])" for class_name in classes
    )
    return rf"<\({tag_name.lower() or '[^ ]++'} (\d+;){class_lookaheads}"


def _extract_first(scope: str, start_pattern: str) -> str:
    return f"get(regexp_extract_all({scope}, {_regex_literal(f'{start_pattern}{_CONTENT_AND_END_TAG}.*')}, 2), 0)"


def _regexp_replace_sql(text: str, pattern: str, replacement: str = "") -> str:
    return f"regexp_replace({text}, {_regex_literal(pattern)}, '{replacement}')"


def _unescape_text(text: str) -> str:
    return f"replace({text}, char(0), '<')"


def _regex_literal(regex: str) -> str:
    return f"r'(?s){regex}'"
