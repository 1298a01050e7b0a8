"""A writer as an application of its own: ``python -m tests.writer_process CATALOGUE FIRST_RESPONSE [hang]``.

It appends one response for each line of its input, and prints how many rows that inserted. With ``hang`` it stops for
good between writing and committing its second response.
"""

import sys
import threading

from feedlake.session import get_session
from feedlake.sources.catalogue import Catalogue
from tests.builders import new_sightings

ROWS = 20


def _hang(*_) -> None:
    print("hanging", flush=True)
    threading.Event().wait()


def main(catalogue_path: str, first_response_id: str, hang_flag: str = "") -> None:
    spark_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
    }
    catalogue = Catalogue(get_session("local[1]", spark_conf), catalogue_path)
    print("ready", flush=True)
    for response_id, _ in enumerate(sys.stdin, int(first_response_id)):
        print(
            catalogue.add_sightings(new_sightings(catalogue.spark, response_id, ROWS)),
            flush=True,
        )
        if hang_flag:
            catalogue.commit = _hang


if __name__ == "__main__":
    main(*sys.argv[1:])
