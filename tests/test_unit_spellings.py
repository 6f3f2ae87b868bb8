"""Unit spelling groups on rows built here: edge spaces of any kind, case, micro sign against Greek mu."""

from __future__ import annotations

from omoplift.plans.reports import lab_unit_spellings


def test_groups_spellings_of_one_unit(spark):
    units = spark.createDataFrame([
        (1, "mmol/L"), (2, "mmol/l"), (3, "\u00a0mmol/L\t"),  # one unit, three spellings (no-break space, tab)
        (4, "\u00b5mol/L"), (5, "\u03bcmol/L"),                # micro sign and Greek mu
        (6, "g/L "),                                    # a single spelling, even with its trailing space
        (7, None), (8, "U/L"), (9, "UI/L"),             # different units stay apart
    ], "id bigint, unit_name string")
    results = spark.createDataFrame(
        [(1,)] * 3 + [(2,)] + [(4,)] * 2 + [(6,)] + [(8,)] + [(None,)] + [(42,)],
        "unit_id bigint")
    got = {tuple(r) for r in lab_unit_spellings(results, units).collect()}
    assert got == {
        ("mmol/l", "mmol/L", 1, 3), ("mmol/l", "mmol/l", 1, 1), ("mmol/l", "\u00a0mmol/L\t", 1, 0),
        ("\u03bcmol/l", "\u00b5mol/L", 1, 2), ("\u03bcmol/l", "\u03bcmol/L", 1, 0),
    }
