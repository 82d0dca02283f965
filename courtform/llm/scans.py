"""Running totals inside an array, in SQL functions alone."""

_CHUNK_SIZE = 12


def prefix_scan_sql(count: str, start: str, step: str) -> str:
    """SQL for an array of ``start`` and then ``count`` results of ``step``. The count must be at least 1.

    ``step`` can name the previous result as ``total`` and its own number, from 0, as ``turn``. Appending
    to an array copies it, so results are gathered in short chunks that are joined at the end.
    """
    chunk = f"""aggregate(
        sequence(opening, least(opening + {_CHUNK_SIZE}, {count}) - 1),
        array(element_at(element_at(chunks, -1), -1)),
        (totals, turn) -> concat(totals, transform(array(element_at(totals, -1)), total -> {step})))"""
    return f"""flatten(aggregate(
        sequence(0, {count} - 1, {_CHUNK_SIZE}),
        array(array({start})),
        (chunks, opening) -> concat(chunks, array(slice({chunk}, 2, {_CHUNK_SIZE})))))"""
