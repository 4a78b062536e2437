"""Record boundary detection for CSV text whose quoted values may contain line breaks.

Only odd-length runs of quotes affect the quote state. A run after a separator or line break toggles the state. Any
other run either closes the open value or is literal text, as in ``5" pipe``; both leave the state unquoted. The state
transition of a block of lines can therefore be computed without knowing its initial state, by any task, in any order.
"""

import numpy as np

_QUOTE, _LINE_FEED, _RETURN = b'"\n\r'
_TAIL_BYTES = 2**13


class Quoting:
    """Tracks quote state in text that starts at a line boundary. ``in_quotes`` is the initial state."""

    def __init__(self, text: bytes, separator: str, in_quotes: bool = False):
        self._data = np.frombuffer(text, np.uint8)
        self._borders = list(b"\r\n" + separator.encode())
        quote_offsets = np.flatnonzero(self._data == _QUOTE)
        starts_run = np.diff(quote_offsets, prepend=-2) > 1
        self._firsts = quote_offsets[starts_run]
        self._lasts = quote_offsets[np.roll(starts_run, -1)]
        self._starts_field = self._is_border(self._firsts - 1)

        is_odd = (self._lasts - self._firsts) % 2 == 0
        toggles = np.cumsum(is_odd & self._starts_field) + in_quotes
        toggles_at_reset = np.maximum.accumulate(
            np.where(is_odd & ~self._starts_field, toggles, 0)
        )
        self._is_inside = np.r_[in_quotes, (toggles - toggles_at_reset) % 2 == 1]

    @property
    def ends_inside(self) -> bool:
        """Whether the text ends inside a quoted value."""
        return bool(self._is_inside[-1])

    @property
    def is_sound(self) -> bool:
        """Whether every quoted value has a closing quote at the end of its field."""
        is_closing = (self._is_inside[:-1] | self._starts_field) & ~self._is_inside[1:]
        return not self.ends_inside and bool(
            self._is_border(self._lasts[is_closing] + 1).all()
        )

    def record_ends(self) -> np.ndarray:
        """Return the offset after each unquoted line feed or carriage return."""
        line_breaks = np.flatnonzero(
            (self._data == _LINE_FEED) | (self._data == _RETURN)
        )
        return (
            line_breaks[~self._is_inside[np.searchsorted(self._firsts, line_breaks)]]
            + 1
        )

    def _is_border(self, offsets: np.ndarray) -> np.ndarray:
        is_out_of_bounds = (offsets < 0) | (offsets == len(self._data))
        return is_out_of_bounds | np.isin(
            self._data.take(offsets, mode="clip"), self._borders
        )


def find_last_record_boundary(
    text: bytes, separator: str, in_quotes: bool = False, tail_bytes: int = _TAIL_BYTES
) -> tuple[int, bool]:
    """Return the end offset of the last complete record (0 if none) and whether the text ends inside quotes.

    If the trailing lines give the same result for both initial quote states, the rest of the text is not scanned.
    """

    def scan_from(start: int, state: bool) -> tuple[int, bool]:
        quoting = Quoting(text[start:], separator, state)
        return int((start + quoting.record_ends()).max(initial=0)), quoting.ends_inside

    if start := text.rfind(b"\n", 0, max(len(text) - tail_bytes, 0)) + 1:
        result = scan_from(start, False)
        if result[0] and result == scan_from(start, True):
            return result
    return scan_from(0, in_quotes)
