"""DICOM tag dictionaries. Implicit VR images do not encode element types, so the reader has to look them up."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

# The standard has about 5,000 tags; the limit leaves ample room for private ones.
MAX_TAGS = 100_000

# Value representations (VRs) of commonly queried standard tags (DICOM PS3.6). Group 60xx matches every overlay
# plane, and the reader resolves ambiguous VRs per image.
_COMMON_TAGS = {
    "AE": "00080054",
    "AS": "00101010",
    "AT": "00280009",
    "CS": "00080005 00080008 00080060 00080061 00080064 00100040 00120062 00180015 00180020 00180021 00180022 "
    "00180023 00181140 00185100 00185101 00200020 00200060 00200062 00280004 00280301 00282110 0040A010 "
    "0040A040 60xx0040",
    "DA": "00080012 00080020 00080021 00080022 00080023 00100030 00400244",
    "DS": "00101020 00101030 00180050 00180060 00180080 00180081 00180082 00180083 00180084 00180087 00180088 "
    "00180090 00180095 00181063 00181100 00181110 00181111 00181120 00181130 00181164 00181190 00181314 "
    "00200032 00200037 00201041 00280030 00281050 00281051 00281052 00281053",
    "DT": "0008002A",
    "FD": "00189087 00189305 00189306 00189307 00189311 00189345",
    "FL": "00181320",
    "IS": "00180086 00180089 00180091 00181150 00181151 00181152 00200011 00200012 00200013 00280008",
    "LO": "00080070 00080080 00080104 00081030 0008103E 00081040 00081090 00100020 00100021 00120063 00180010 "
    "00181000 00181020 00181030 00201040 00281054 00400254",
    "LT": "001021B0 00104000 00204000",
    "OW": "00283006 60xx3000 7FE00010",
    "PN": "00080090 00081048 00081050 00081060 00081070 00100010 00101001 00321032 0040A123",
    "SH": "00080050 00080100 00080102 00081010 00102160 00180024 00181160 00181210 00200010",
    "SL": "00186020",
    "SQ": "00081032 00081110 00081111 00081115 00081140 00082112 00082218 00101002 00120064 00186011 00209113 "
    "00209116 00283000 00283010 00289110 00400275 0040A043 0040A168 0040A730 00540016 52009229 52009230",
    "SS": "00189219 60xx0050",
    "ST": "00080081 00082111",
    "TM": "00080013 00080030 00080031 00080032 00080033 00400245",
    "UI": "00080014 00080016 00080018 00081150 00081155 0020000D 0020000E 00200052",
    "UL": "00186018",
    "US": "00181310 00280002 00280006 00280010 00280011 00280100 00280101 00280102 00280103 60xx0010 60xx0011 "
    "60xx0100 60xx0102",
    "US or SS": "00280106 00280107 00280120 00283002",
    "UT": "0040A160",
}


class StandardDictionary(dict):
    """Maps common tags and any in ``more`` to VRs, with fallbacks for group lengths, private creators and overlays."""

    def __init__(self, more: Mapping[str, str] | None = None):
        super().__init__(
            {tag: vr for vr, tags in _COMMON_TAGS.items() for tag in tags.split()}
        )
        self.update(more or {})

    def get(self, tag: str, default: str | None = None) -> str | None:
        group = int(tag[:4], 16)
        element = int(tag[4:], 16)
        if tag in self:
            return self[tag]
        if element == 0:
            return "UL"
        if group % 2:
            is_private_creator = 0x10 <= element <= 0xFF
            return "LO" if is_private_creator else default
        return (
            super().get(f"60xx{tag[4:]}", default)
            if 0x6000 <= group <= 0x601E
            else default
        )


def load_dictionary(tags_df: DataFrame) -> dict[str, str]:
    """Collect a ``(tag, vr)`` table into a dict with no default tags. Size is capped because every task gets a copy."""
    rows = tags_df.select("tag", "vr").take(MAX_TAGS + 1)
    if len(rows) > MAX_TAGS:
        raise ValueError(f"A tag dictionary may have at most {MAX_TAGS} rows")
    return {tag: vr for tag, vr in rows}
