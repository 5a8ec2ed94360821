"""The command-line job end to end, in its own process."""

import csv
import os
import subprocess
import sys

import pyarrow as pa
import pyarrow.parquet as pq

from ticklens.__main__ import parse_args

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_arguments():
    args = parse_args(["--input-path", "a", "--input-path", "b", "--output-path", "o.csv", "--preview"])
    assert args.input_path == ["a", "b"] and args.preview and args.zone == "UTC" and not args.folder


def run_cli(*args):
    env = {**os.environ, "PYTHONPATH": REPO}
    return subprocess.run(
        [sys.executable, "-m", "ticklens", "--master", "local[2]", *args],
        env=env,
        capture_output=True,
        text=True,
        timeout=300,
    )


def test_main_writes_csv(scratch):
    pq.write_table(
        pa.table(
            {
                "SaleDateTime": pa.array([1723629600000000000], pa.int64()),
                "Price": [17.65],
                "Quantity": [476.0],
                "SaleValue": [8401.0],
            }
        ),
        f"{scratch}/t.parquet",
    )
    done = run_cli("--input-path", f"{scratch}/t.parquet", "--output-path", f"{scratch}/o.csv", "--zone", "Australia/Sydney", "--preview")
    assert done.returncode == 0, done.stderr[-2000:]
    assert "Tick schema as read" in done.stdout
    with open(f"{scratch}/o.csv") as f:
        rows = list(csv.reader(f))
    assert rows == [
        ["HourOfDay", "TotalSaleValue", "TotalQuantity", "MaxPrice", "MinPrice"],
        ["20", "8401.0", "476.0", "17.65", "17.65"],
    ]


def test_main_fails_with_status(scratch):
    done = run_cli("--input-path", f"{scratch}/missing.parquet", "--output-path", f"{scratch}/o.csv")
    assert done.returncode != 0
    assert not os.path.exists(f"{scratch}/o.csv")


def test_main_writes_a_folder_with_one_part_file(scratch):
    pq.write_table(
        pa.table(
            {
                "SaleDateTime": pa.array([1723629600000000000, None], pa.int64()),
                "Price": [17.65, 1.0],
                "Quantity": [476.0, 2.0],
                "SaleValue": [8401.0, 2.0],
            }
        ),
        f"{scratch}/t.parquet",
    )
    done = run_cli("--input-path", f"{scratch}/t.parquet", "--output-path", f"{scratch}/out", "--folder", "--declared-schema")
    assert done.returncode == 0, done.stderr[-2000:]
    parts = [n for n in os.listdir(f"{scratch}/out") if n.startswith("part-") and n.endswith(".csv")]
    assert len(parts) == 1
    with open(f"{scratch}/out/{parts[0]}") as f:
        rows = list(csv.reader(f))
    assert rows == [
        ["HourOfDay", "TotalSaleValue", "TotalQuantity", "MaxPrice", "MinPrice"],
        ["10", "8401.0", "476.0", "17.65", "17.65"],
        ["", "2.0", "2.0", "1.0", "1.0"],
    ]
