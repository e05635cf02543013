"""Header listing: names in lower case, and a report of the files that have none."""

import os

from clickrank.sources.csv_io import header_report


def test_colliding_and_missing_files_are_reported(spark, scratch):
    # Made-up files: a good header, one whose names collide in lower case, and one that is not there.
    for name, header in (("Good.csv", "Display_ID,Ad Id"), ("clash.csv", "Key,KEY")):
        with open(os.path.join(scratch, name), "w") as f:
            f.write(f"{header}\n1,2\n")
    columns, failed = header_report(spark, [os.path.join(scratch, n) for n in ("Good.csv", "clash.csv", "absent.csv")])
    assert sorted(map(tuple, columns.collect())) == [("good", 1, "display_id"), ("good", 2, "ad id")]
    errors = {r.table: r.error for r in failed.collect()}
    assert set(errors) == {"clash", "absent"} and "collide" in errors["clash"]
