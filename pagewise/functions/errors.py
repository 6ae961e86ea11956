"""Failure classification over call and page logs, as one CASE per row.

The tests run in a fixed order and the first that holds decides, so a status
outside 2xx is looked at before exception types and message words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exception types that count as network trouble (transient) in error categories.
NETWORK_TYPES = ["java.net.ConnectException", "java.net.SocketTimeoutException",
                 "java.net.UnknownHostException"]
# Exception types that point at a bad configuration or call.
CONFIG_TYPES = ["java.lang.IllegalArgumentException", "java.lang.IllegalStateException"]
# Exception types of TLS and certificate failures.
TLS_TYPES = ["javax.net.ssl.SSLException", "javax.net.ssl.SSLHandshakeException",
             "java.security.cert.CertificateException"]
# Statuses that are always worth a retry.
ALWAYS_RETRY_STATUSES = [401, 408, 429, 502, 503, 504]
# I/O exception types that are worth a retry when no usable status came back.
RETRY_IO_TYPES = ["java.io.IOException", "java.net.SocketTimeoutException",
                  "java.net.ConnectException", "java.net.UnknownHostException",
                  "javax.net.ssl.SSLHandshakeException",
                  "com.fasterxml.jackson.core.JsonParseException"]
DEFAULT_RETRY_CODES = "400-"


def _has_any(m: Column, words: list[str]) -> Column:
    out = F.lit(False)
    for w in words:
        out = out | F.contains(m, F.lit(w))
    return out


def lowered_message(message: Column) -> Column:
    return F.lower(F.coalesce(message, F.lit("")))


def error_category(status: Column, error_type: Column, message: Column) -> Column:
    """AUTHENTICATION, RATE_LIMIT, CLIENT_ERROR, TRANSIENT, DATA_FORMAT, CONFIGURATION or UNKNOWN."""
    m = lowered_message(message)
    t = F.coalesce(error_type, F.lit(""))
    bad_status = status.isNotNull() & ~status.between(200, 299)
    return (F.when(bad_status & status.isin(401, 403), "AUTHENTICATION")
            .when(bad_status & (status == 429), "RATE_LIMIT")
            .when(bad_status & status.between(400, 499), "CLIENT_ERROR")
            .when(bad_status & (status >= 500), "TRANSIENT")
            .when(t.isin(NETWORK_TYPES) | _has_any(m, ["connection", "timeout"]), "TRANSIENT")
            .when(_has_any(m, ["json", "parse", "format"]), "DATA_FORMAT")
            .when(t.isin(CONFIG_TYPES) | _has_any(m, ["config", "invalid"]), "CONFIGURATION")
            .otherwise("UNKNOWN"))


def connection_diagnosis(error_type: Column, message: Column) -> Column:
    """SSL_TLS, CONNECTION, TIMEOUT, DNS, AUTHENTICATION or GENERIC error, in that order."""
    m = lowered_message(message)
    t = F.coalesce(error_type, F.lit(""))
    return (F.when(t.isin(TLS_TYPES) | F.contains(t, F.lit("SSL"))
                   | _has_any(m, ["ssl", "tls", "certificate", "handshake"]), "SSL_TLS_ERROR")
            .when((t == "java.net.ConnectException")
                  | (F.contains(m, F.lit("connection")) & _has_any(m, ["closed", "refused"])),
                  "CONNECTION_ERROR")
            .when((t == "java.net.SocketTimeoutException") | _has_any(m, ["timeout", "timed out"]),
                  "TIMEOUT_ERROR")
            .when((t == "java.net.UnknownHostException") | _has_any(m, ["unknown host", "name resolution"]),
                  "DNS_ERROR")
            .when(_has_any(m, ["unauthorized", "authentication", "401", "403"]), "AUTHENTICATION_ERROR")
            .otherwise("GENERIC_ERROR"))


def connection_severity(error_type: Column) -> Column:
    t = F.coalesce(error_type, F.lit(""))
    return F.when(t.isin(TLS_TYPES + ["java.net.UnknownHostException"]), "HIGH").otherwise("MEDIUM")


def retry_ranges(codes: Column) -> Column:
    """Parse '404,500-503' or '400-' into array<struct<lo int, hi int>>; NULL/blank means '400-'.

    Parts are trimmed; 'a-b' is a to b, 'a-' a and above, 'a' alone; other parts are ignored.
    """
    spec = F.when(F.coalesce(F.trim(codes), F.lit("")) == "", F.lit(DEFAULT_RETRY_CODES)).otherwise(codes)
    parts = F.transform(F.split(spec, ","), lambda p: F.trim(p))
    parsed = F.transform(parts, lambda p: F.struct(
        F.when(p.rlike(r"^[0-9]+(-[0-9]*)?$"),
               F.regexp_extract(p, r"^([0-9]+)", 1).try_cast("int")).alias("lo"),
        F.when(p.rlike(r"^[0-9]+-$"), F.lit(2147483647))
         .when(p.rlike(r"^[0-9]+-[0-9]+$"), F.regexp_extract(p, r"-([0-9]+)$", 1).try_cast("int"))
         .when(p.rlike(r"^[0-9]+$"), p.try_cast("int")).alias("hi")))
    return F.filter(parsed, lambda r: r["lo"].isNotNull() & r["hi"].isNotNull())


def retryable(status: Column, error_type: Column, codes: Column) -> Column:
    """True for calls worth sending again under the endpoint's retry codes."""
    ranges = retry_ranges(codes)
    in_range = F.exists(ranges, lambda r: status.between(r["lo"], r["hi"]))
    bad_status = status.isNotNull() & ~status.between(200, 299)
    io = F.coalesce(error_type, F.lit("")).isin(RETRY_IO_TYPES)
    return F.when(bad_status, status.isin(ALWAYS_RETRY_STATUSES) | F.coalesce(in_range, F.lit(False))
                  ).otherwise(io)
