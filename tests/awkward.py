"""Synthetic dataset of edge cases that are rare in real data.

Covers nulls in every nullable column, NaN and infinities, ties, boundary values for every
threshold, special characters, malformed lines, and a hot key with over a third of each table's rows.
"""

import random
from datetime import datetime, timedelta
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from tests import captures
from wireloom import schemas
from wireloom.sources.datasets import TABLES

START, EPOCH = datetime(2025, 3, 8), 1_741_392_000
CLASSES = ["malicious", "suspicious", "benign", "background"]
HOSTS = [f"10.0.0.{n}" for n in range(1, 60)] + [
    "",
    " 10.0.0.1",
    "hôte",
    "\U0001f5a7",
    "￮",
]
EDGE_CASE_TEXTS = [
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\rlf\r\n",
    " padded ",
    "back\\slash",
    "#",
    '""',
    "ünï",
]
ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


class EdgeCaseRowGenerator(random.Random):
    """Generate edge-case rows for each table through a method named after that table."""

    def pick(self, *values):
        return self.choice(values)

    def mostly(self, typical_value, *edge_values):
        return (
            self.choice(edge_values or [None])
            if self.random() < 0.08
            else typical_value
        )

    def host(self):
        return HOSTS[0] if self.random() < 0.35 else self.choice(HOSTS)

    def moment(self, hours):
        return START + timedelta(hours=self.randrange(hours))

    def bronze_packets(self):
        flags = (
            ["0x0002"] * 6 + ["0x0012", "0x0010"] * 2 + ["0x0011", "0x0014", "0x0018"]
        )
        for packet_id in self.sample(range(-(10**6), 10**7), 3000):
            is_hot_key = self.random() < 0.4
            endpoints = (
                [(HOSTS[8], 80), (HOSTS[9], 5000)]
                if is_hot_key
                else [self.end(), self.end()]
            )
            (src, sport), (dst, dport) = self.sample(endpoints, 2)
            offset = (
                self.randrange(0, 200, 10)
                if is_hot_key
                else self.randrange(0, 4000, 300)
            )
            transport = self.pick("tcp", "tcp", "udp")
            yield {
                "id": packet_id,
                "frame_time_epoch": self.mostly(
                    EPOCH + offset + 0.0, None, nan, inf, -inf, -0.5
                ),
                "frame_len": self.mostly(self.randrange(60, 1500), None, 2**31 - 1),
                "ip_src": self.mostly(src),
                "ip_dst": self.mostly(dst),
                "ip_ttl": self.mostly(self.pick(64, 128)),
                "ip_proto": self.mostly(6, None, 0, 1, 17),
                f"{transport}_srcport": sport,
                f"{transport}_dstport": dport,
                "tcp_flags": self.mostly(
                    self.choice(flags), None, "0x00C2", "2", "0x0002\n", ""
                ),
                "tcp_window_size": self.mostly(self.pick(2**30, 2**30, 512)),
                "tcp_options_mss_val": self.pick(None, None, 536, 1460),
                "tcp_options_sack_perm": self.mostly(None, "", "0402"),
                "loaded_at": self.mostly(self.moment(72)),
            }

    def end(self):
        return self.choice(HOSTS[-7:]), self.pick(None, 0, 80, 80)

    def session_archive(self):
        packet_counts = [
            0,
            1,
            2,
            3,
            4,
            5,
            9,
            10,
            49,
            50,
            51,
            100,
            101,
            500,
            1000,
            1001,
            10000,
            10001,
        ]
        for i in range(2000):
            start = (
                EPOCH + 3600 * self.pick(0, 1, 24, 25, 48) + self.pick(0.0, 0.5, 3599.0)
            )
            row = {
                "session_id": f"{self.choice(EDGE_CASE_TEXTS)}{i}",
                "src_ip": self.host(),
                "dst_ip": self.host() if i % 8 == 0 else f"172.16.0.{i}",
                "dst_port": self.mostly(self.randrange(20)),
                "protocol": self.mostly(6, None, 0),
                "start_time": self.mostly(start, None, nan, inf, -inf, -1.0),
                "duration": self.mostly(
                    self.pick(0.0, 0.1, 0.5, 1.0, 10.0, 60.0, 600.0, 3601.0)
                ),
                "packet_count": self.mostly(self.choice(packet_counts), None, -1, -5),
                "total_bytes": self.mostly(self.randrange(10**12)),
                "handshake_complete": self.mostly(self.pick(True, False, False)),
                "proper_close": self.mostly(self.pick(True, False)),
                "ttl_mean": self.mostly(64.0, None, nan),
                "mss": self.pick(None, 1460),
                "sack_permitted": self.pick(None, True, False),
            } | {
                f"{flag}_count": self.mostly(self.pick(0, 1))
                for flag in ("syn", "ack", "rst")
            }
            if i < 160:
                beacon_time = EPOCH + i // 4 * 1000 + self.random() * (i % 4) ** 5
                row |= {
                    "src_ip": HOSTS[1],
                    "dst_ip": HOSTS[i % 4],
                    "start_time": beacon_time,
                }
                row |= {"dst_port": self.pick(None, 0), "protocol": 6}
            if i == 500:
                row |= {"duration": nan, "packet_count": 10001}
            yield row

    def flow_features(self):
        for i in range(900):
            label = self.mostly(
                self.choice(CLASSES + CLASSES[1:2] * 3), None, None, "Benign", ""
            )
            class_signal = self.pick(1.0, 2.0, 3.0) + 3 * (
                CLASSES.index(label) if label in CLASSES else 0
            )
            values = {name: self.lognormvariate(0, 2) for name in schemas.FEATURES} | {
                "log_packet_count": class_signal,
                "avg_packet_size": -2 * class_signal,
                "ack_ratio": class_signal + self.random(),
                "syn_ratio": self.pick(0.0, -0.0, 0.0, 0.0, 0.0, self.random()),
                "rst_ratio": 0.1,
                "fin_ratio": None,
                "ttl_mean": 1e4 + self.gauss(0, 1),
                "ttl_std": float(i) if i < 3 else None,
            }
            row = {
                name: (
                    self.pick(True, False, None)
                    if dtype == "boolean"
                    else self.mostly(values[name], None, nan, inf, -inf)
                )
                for name, dtype in schemas.FEATURES.items()
            }
            yield row | {
                "flow_id": (
                    f"{self.choice(EDGE_CASE_TEXTS)}{i}{self.choice(EDGE_CASE_TEXTS)}"
                    if i
                    else ""
                ),
                "label": "lonely" if i == 7 else label,
                "created_at": self.mostly(self.moment(24 * 70)),
            }

    def prediction_log(self):
        models = ["forest", "boosted", "forest_baseline", "aggressive", "balanced"]
        for prediction_id in range(3000):
            probability = self.pick(
                0.0, 0.3, 0.5, 0.75, 0.9, 0.29, 0.57, 0.07, self.random()
            )
            yield {
                "prediction_id": prediction_id,
                "run_name": self.mostly("busy", *"abcdefghijkl"),
                "model_name": self.choice(models),
                "split_name": self.pick("train", "test", "test", "live", "Test"),
                "flow_id": "" if self.random() < 0.35 else f"f{self.randrange(150)}",
                "src_ip": self.mostly(self.host()),
                "dst_ip": self.mostly(self.host()),
                "packet_count": self.pick(None, 5, 1_000_000, 1_000_001),
                "label": self.mostly(self.choice(CLASSES), None, "all", "Malicious"),
                "predicted_class": self.mostly(self.choice(CLASSES[:3]), None, "other"),
                "malicious_probability": self.mostly(
                    probability, None, nan, inf, -0.0, -1.0, 1.0
                ),
                "scored_at": self.moment(96),
            }

    def analyst_reviews(self):
        for review_id in range(90):
            row = {
                "review_id": review_id,
                "flow_id": "" if self.random() < 0.35 else f"f{self.randrange(150)}",
                "verdict": self.pick(
                    "scan", " SCAN ", "backup", "\tscan", "unsure", None
                ),
                "reviewed_at": self.moment(96),
            }
            yield from [row] * self.pick(1, 1, 2)

    def anomaly_findings(self):
        for _ in range(400):
            row = {
                "anomaly_id": self.mostly(
                    self.pick(1, self.randrange(120), self.randrange(120))
                ),
                "src_ip": self.mostly(self.host()),
                "detection_method": self.pick(None, "a", "B"),
                "anomaly_score": self.pick(None, nan, inf, 1.0),
                "confidence": self.pick(None, 0.5),
                "evidence": self.mostly(
                    self.pick('{"a":1,"a":[2]}', "7", None), "", "{", "{} x"
                ),
                "severity": self.mostly(
                    self.pick("low", "critical", "high", None), "LOW", "low "
                ),
                "detected_at": self.mostly(
                    START + timedelta(hours=self.pick(0, 24, 25, 48))
                ),
            }
            yield from [row] * self.pick(1, 1, 2)

    def packet_export_lines(self):
        edge_values = ",64.0,64.5,-0,007,1e3, 7,+7,.5,5.,2147483648,x\ry".split(",")
        candidate_columns = [*schemas.PACKET_EXPORT, "vlan.id", "ip.ttl"]
        for file_index, n_rows in enumerate([400, 0, 1, 50, 50, 50]):
            columns = self.sample(candidate_columns, self.pick(20, 20, 12))
            lines = [",".join(columns)]
            for _ in range(n_rows):
                line = ",".join(
                    self.mostly(str(self.randrange(999)), *edge_values) for _ in columns
                )
                lines.append(self.mostly(line, "", lines[0], f"{line},", line[:20]))
            for line_index, line in enumerate(lines):
                line_ending = "\r" if file_index % 2 else ""
                path = f"exports/{EDGE_CASE_TEXTS[file_index]}.csv"
                yield {
                    "file_path": path,
                    "line_no": 3 + line_index * 700,
                    "line_text": line + line_ending,
                }

    def feature_export_lines(self):
        header = "label,is_burst,duration,flow_id,duration\r"
        lines = [header, "benign,T,1e-3,a,x", "", "b,yes,1,c,1"]
        for line_index, line in enumerate(lines):
            yield {
                "file_path": "gold.csv",
                "line_no": 2 * line_index,
                "line_text": line,
            }

    def capture_files(self):
        for i in range(6):
            frames = [
                captures.build_link_frame(packet)
                for packet in captures.build_tcp_conversation(port=i)
            ]
            yield {
                "file_path": f"data/raw/{i}.pcap",
                "modified_at": self.moment(24),
                "file_bytes": captures.build_pcap(frames[:i])[
                    : 100 if i == 3 else None
                ],
            }

    def capture_reviews(self):
        return self.analyst_reviews()

    def archive_labels(self):
        session_ids = [row["session_id"] for row in self.session_archive()]
        for flow_id in [*session_ids[20:], "no such session"]:
            yield {
                "flow_id": flow_id,
                "label": self.mostly(self.choice(CLASSES), None, "", "Benign "),
            }

    def verdict_classes(self):
        return [
            {"verdict": "scan", "label": "malicious"},
            {"verdict": "backup", "label": "benign"},
        ]

    def trusted_hosts(self):
        return [{"ip": HOSTS[0]}, {"ip": HOSTS[0]}, {"ip": "hôte"}]


def write_dataset(output_dir, get_rows):
    """Write every table of a dataset as Parquet, using the rows from ``get_rows(table_name)``."""
    for table_name, schema in TABLES.items():
        arrow_schema = pa.schema(
            {name: ARROW_TYPES[dtype] for name, dtype in schema.items()}
        )
        arrow_table = pa.Table.from_pylist(list(get_rows(table_name)), arrow_schema)
        pq.write_table(
            arrow_table, output_dir / f"{table_name}.parquet", row_group_size=400
        )
    return str(output_dir)


def write_edge_case_dataset(output_dir, seed=1):
    generator = EdgeCaseRowGenerator(seed)
    return write_dataset(
        output_dir, lambda table_name: getattr(generator, table_name)()
    )
