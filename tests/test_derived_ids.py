"""Vector ids that depend on what the features say, not on how they are written."""

import hashlib
from datetime import datetime

from driftscope.functions.canonical_json import canonical


def test_canonical_form():
    wanted = '{"a": [1.50, {"x": null, "y": true}], "z": 1e3, "\\u00e9": "\\ud83d\\ude00"}'
    for text in ('{"z":1e3,"é":"😀","a":[1.50,{"y":true,"x":null}]}', ' {"a" : [1.50, {"x":null,"y":true}],"\\u00E9":"\\uD83D\\uDE00","z":1e3 }'):
        assert canonical(text) == wanted
    assert [canonical(t) for t in (None, "", "[1]", '{"a": NaN}', '{"a"', "[" * 9999)] == [None] * 6
    assert canonical('{"A":1}') != canonical('{"a":1}')
