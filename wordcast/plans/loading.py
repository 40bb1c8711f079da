"""Load corpora stored as SequenceFiles into the table of delivered lines."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.sources import stages, tables
from wordcast.sources.sequence import read_sequence_records


def load_sequence_corpus(spark: SparkSession, tables_dir: str, corpus: str = "", input_path: str = "") -> DataFrame:
    """Add one corpus to ``ngram_lines`` under ``tables_dir`` and return the table.

    Records keep their 64-bit keys and lines.  Every corpus is a folder of the
    table, so corpora can be loaded in any order, one run each; one that is
    there already is left as it is.  A load that stops halfway adds nothing, and can
    be run again.
    """
    if not re.fullmatch(r"[\w.+-]+", corpus) or not input_path:
        raise ValueError("name a corpus (letters, digits, . _ + -) and the path of its SequenceFiles")
    table = tables.table_path(tables_dir, "ngram_lines")
    folder, unfinished = f"{table}/corpus={corpus}", f"{table}/_loading-{uuid.uuid4().hex}"
    if not stages.path_exists(spark, f"{folder}/_SUCCESS"):
        # Readers pass over folders whose name begins with an underscore.
        (read_sequence_records(spark, input_path).withColumn("source_file", F.lit(input_path))
         .withColumn("loaded_at", F.current_timestamp()).write.mode("errorifexists").parquet(unfinished))
        stages.rename(spark, unfinished, folder)
    return tables.read_lines(spark, tables_dir)
