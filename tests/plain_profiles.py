"""Reference profiler for a directory tree of CSV files, using Python's csv module and exact decimals."""

import csv
import math
import re
import statistics

import numpy as np
import pyarrow as pa


def _is_number(text: str) -> bool:
    is_decimal = re.fullmatch(
        r"[-+]?(?!0[0-9])([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?", text
    )
    return bool(is_decimal) and math.isfinite(float(text))
