"""Bounded edit distance as a Spark SQL expression, using the banded bit-vector algorithm of Hyyrö (2003)."""

from crawlframe.functions.sql import let

_INITIAL_BLOCK_SIZE = 8
_MAX_EDITS = 30


def common_prefix_length(left: str, right: str) -> str:
    """Build SQL that finds the common prefix length of two strings, in code points, by binary search."""
    step_size = "shiftleft(1, _power)"
    increment = f"if(substr({left}, _same + 1, {step_size}) = substr({right}, _same + 1, {step_size}), {step_size}, 0)"
    exponents = f"sequence(int(log2(length({left}) + 1)), 0, -1)"
    return f"least(length({left}), aggregate({exponents}, 0, (_same, _power) -> _same + {increment}))"


def within_edit_distance(left: str, right: str, max_edits: int) -> str:
    """Build a SQL predicate that checks whether two strings have a Levenshtein distance of at most `max_edits`.

    Only a band of `2 * max_edits + 1` diagonals of the distance matrix is needed. Each column of the band is stored
    as two bit vectors, `up` and `down`, marking positive and negative vertical deltas. Columns are processed after
    the common prefix in blocks that double in size, allowing an early exit once the distance exceeds `max_edits`.
    """
    if not 0 <= max_edits <= _MAX_EDITS:
        raise ValueError(
            f"the band must fit a 64-bit word, so max_edits can be 0 to {_MAX_EDITS}"
        )
    band_width = 2 * max_edits + 1
    full_mask = f"{(1 << band_width) - 1}L"
    upper_band_mask = f"{(1 << max_edits) - 1}L"

    match_mask = " | ".join(
        f"if(get(_rows, _column + {row}) = _char, {1 << row}L, 0L)"
        for row in range(band_width)
    )
    diag_zero = f"((((_match & _state.up) + _state.up) ^ _state.up) | _match | _state.down) & {full_mask}"
    horiz_pos = "(_state.down | ~(_level | _state.up))"
    next_state = f"""named_struct(
        'up', ((_level & _state.up) | ~(shiftright(_level, 1) | {horiz_pos})) & {full_mask},
        'down', shiftright(_level, 1) & {horiz_pos},
        'edits', _state.edits + 1 - getbit(_level, {max_edits} + _pair.surplus))"""

    block_size = f"shiftleft({_INITIAL_BLOCK_SIZE}, _block)"
    block_start = f"_pair.prefix + {block_size} - {_INITIAL_BLOCK_SIZE} + 1"
    column_masks = let(
        "_rows",
        f"split(substr(_pair.padded, {block_start}, {block_size} + {band_width - 1}), '')",
        f"transform(split(substr({right}, {block_start}, {block_size}), ''), (_char, _column) -> {match_mask})",
    )
    predicate = f"""aggregate(
        sequence(0, int(log2(_pair.n_columns / {_INITIAL_BLOCK_SIZE} + 1))),
        named_struct('up', {full_mask} ^ {upper_band_mask}, 'down', {upper_band_mask}, 'edits', abs(_pair.surplus)),
        (_before, _block) -> if(_before.edits > {max_edits} OR {block_start} > _pair.n_columns, _before,
            aggregate({column_masks}, _before, (_state, _match) -> {let("_level", diag_zero, next_state)})),
        _last -> _last.edits <= {max_edits})"""
    pair = f"""named_struct('padded', concat(space({max_edits}), {left}), 'prefix', {common_prefix_length(left, right)},
        'n_columns', length({right}), 'surplus', length({left}) - length({right}))"""
    return let("_pair", pair, predicate)
