"""Pin character classification to one Unicode version, so that token ids are stable across package upgrades.

Split patterns match on whether a character is a letter or a digit. tiktoken uses Unicode 16.0, which treats
characters added later as neither. The `regex` package uses the latest version available when it was released.
"""

import unicodedata

# Code points added in Unicode 15.1 and 16.0. Python 3.12 to 3.14 support all earlier ones and no later ones.
_RECENT_CODE_POINT_SPEC = """
    0897 1B4E-1B4F 1B7F 1C89-1C8A 2427-2429 2FFC-2FFF 31E4-31E5 31EF A7CB-A7CD A7DA-A7DC 105C0-105F3 10D40-10D65
    10D69-10D85 10D8E-10D8F 10EC2-10EC4 10EFC 11380-11389 1138B 1138E 11390-113B5 113B7-113C0 113C2 113C5
    113C7-113CA 113CC-113D5 113D7-113D8 113E1-113E2 116D0-116E3 11BC0-11BE1 11BF0-11BF9 11F5A 13460-143FA
    16100-16139 16D40-16D79 18CFF 1CC00-1CCF9 1CD00-1CEB3 1E5D0-1E5FA 1E5FF 1F8B2-1F8BB 1F8C0-1F8C1 1FA89 1FA8F
    1FABE 1FAC6 1FADC 1FADF 1FAE9 1FBCB-1FBEF 2EBF0-2EE5D
"""
_RECENT_CODE_POINT_RANGES = [
    (int(bounds[0], 16), int(bounds[-1], 16))
    for bounds in (span.split("-") for span in _RECENT_CODE_POINT_SPEC.split())
]

# A code point that will never be assigned.
_NONCHARACTER = 0xFFFF


class PinnedUnicodeTable(dict):
    """A `str.translate` table that masks code points unassigned in Unicode 16.0 and leaves all others unchanged."""

    def __missing__(self, code_point: int) -> int:
        is_assigned = unicodedata.category(chr(code_point)) != "Cn" or any(
            first <= code_point <= last for first, last in _RECENT_CODE_POINT_RANGES
        )
        return self.setdefault(code_point, code_point) if is_assigned else _NONCHARACTER
