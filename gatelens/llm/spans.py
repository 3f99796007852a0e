"""SQL expression builders for finding regex matches and their offsets."""

from collections.abc import Sequence

CONTEXT_CHARS = 40


def quoted(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def bind(body: str, **bindings: str) -> str:
    """Wrap ``body`` in let bindings that are each evaluated once. Later bindings may reference earlier ones.

    Spark re-evaluates an expression inside a lambda for every element. Passing it as a lambda argument avoids that.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def find_matches(text: str, pattern: str) -> str:
    """Build SQL for the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match is a struct of ``start`` and exclusive ``end`` in code points, the matched ``value``, and the context
    ``before`` and ``after`` it, up to ``CONTEXT_CHARS`` or the adjacent match. Spark SQL does not return the offsets
    of all matches, so they are derived from the cumulative lengths of the matches and the gaps between them.
    """
    matches_with_offsets = bind(
        f"""transform(hits, (hit, i) -> named_struct(
            'start', ends[i] - length(hit), 'end', ends[i], 'value', hit,
            'before', right(gaps[i], {CONTEXT_CHARS}), 'after', left(gaps[i + 1], {CONTEXT_CHARS})))""",
        gaps=f"split({text}, {quoted(pattern)})",
        ends=_running_sums(
            "transform(hits, (hit, i) -> length(gaps[i]) + length(hit))"
        ),
    )
    return bind(
        f"IF(size(hits) = 0, array(), {matches_with_offsets})",
        hits=f"regexp_extract_all({text}, {quoted(pattern)}, 0)",
    )


def format_spans(spans: str) -> str:
    """Build SQL that formats an array of spans as comma-separated ``kind:start:end`` entries."""
    return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"


def sorted_by(items: str, *sort_keys: str) -> str:
    """Build SQL that sorts an array by key expressions, which refer to each element as ``item``."""
    keyed = f"transform({items}, item -> struct({', '.join(sort_keys)}, item AS item))"
    return f"transform(sort_array({keyed}), keyed -> keyed.item)"


def index_in(names: Sequence[str], value: str) -> str:
    """Build SQL for the 1-based position of ``value`` in ``names``."""
    return f"array_position(array({', '.join(map(quoted, names))}), {value})"


def _running_sums(numbers: str) -> str:
    """Build SQL for the prefix sums of a non-empty array.

    Each append copies the array, so the sums are computed in blocks of sqrt(n) elements.
    """

    def prefix_sums(start: str, terms: str) -> str:
        return f"aggregate({terms}, array({start}), (sums, term) -> concat(sums, array(element_at(sums, -1) + term)))"

    return bind(
        f"flatten(transform(blocks, (block, k) -> slice({prefix_sums('carried[k]', 'block')}, 2, width)))",
        numbers=numbers,
        width="int(ceil(sqrt(size(numbers))))",
        blocks="transform(sequence(1, size(numbers), width), head -> slice(numbers, head, width))",
        carried=prefix_sums(
            "0",
            "transform(blocks, block -> aggregate(block, 0, (total, term) -> total + term))",
        ),
    )
