"""Syncing a defined zone with new deliveries, compared with fresh copies; profiles of its tables."""

from __future__ import annotations

import os

import pytest
from vertexflow.plans.graph_load import load_from_raw

FIRST = {
    "a/dboPerson.txt": 'id,name\n1,Ann\n2,"B, o"\nbad\n', "b/dboPerson.txt": "id,name\n", "gone.txt": "id\n7\nx,y\n",
    "_same.txt": "k,v\n1,\n", "a/empty.txt": "", "order.txt": "x\n1\n2\n",
}
SECOND = {k: v for k, v in FIRST.items() if k != "gone.txt"} | {
    "a/dboPerson.txt": "id,name\n1,Ann\n3,C\n-4,Zoë\n", "new/t.txt": "id\n1\n1,2\n", "order.txt": "x\n2\n1\n",
}


def write(root, files):
    for path, text in files.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w", encoding="utf-8") as f:
            f.write(text)
    return root


def test_a_load_can_be_repeated_after_a_failure(spark, scratch_dir):
    raw = write(f"{scratch_dir}/raw", {"dboPerson.txt": "id,name\na,Ann\n"})
    places = f"{scratch_dir}/defined", f"{scratch_dir}/container"
    with pytest.raises(FileNotFoundError):
        load_from_raw(spark, raw, *places)
    write(raw, {"dboRelation.txt": "fromid,toid,relationtype\na,a,self\n"})
    for _ in range(2):
        _, container = load_from_raw(spark, raw, *places)
        assert spark.read.parquet(container.path).count() == 2
