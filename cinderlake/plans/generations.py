"""Replacing a mart's tables as a whole.

A rebuild never touches the tables in use: it writes a new generation of them beside the
old one and then publishes it with one small file. That file appears complete or not at
all, so every job and reader sees either the old tables or the new ones, and a rebuild
that fails changes nothing. The file also keeps the options that the tables were
built with, so later incremental runs go on with the same ones.
"""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import SparkSession

from cinderlake import storage
from cinderlake.plans.layout import MartLayout

#: The options a mart can be built with, as they are until it is rebuilt with others.
PLAIN = {"rollover": False, "repair": False}


def current(spark: SparkSession, layout: MartLayout) -> MartLayout:
    """The layout with the generation and options in force, whichever the given one names."""
    published = [f for f in storage.list_files(spark, layout.generations_dir) if f.endswith(".json")]
    if not published:
        return replace(layout, generation=0, **PLAIN)
    return replace(layout, **PLAIN | json.loads(storage.read_text(spark, published[-1])))


def following(spark: SparkSession, layout: MartLayout, **options) -> MartLayout:
    """A layout for a generation to be built, in folders that no earlier attempt has used."""
    now = current(spark, layout)
    number = now.generation + 1
    while any(storage.exists(spark, p) for p in _folders(replace(now, generation=number))):
        number += 1
    return replace(now, generation=number, **options)


def _folders(layout: MartLayout) -> list[str]:
    return [layout.silver_path, layout.gold_path, layout.gold_checkpoint, layout.quarantine_path, layout.withdrawn_path]


def publish(spark: SparkSession, layout: MartLayout) -> None:
    """Make the layout's generation the one in force."""
    name = f"{layout.generations_dir}/{layout.generation:09d}.json"
    storage.write_text(spark, name, json.dumps({"generation": layout.generation} | {option: getattr(layout, option) for option in PLAIN}))
