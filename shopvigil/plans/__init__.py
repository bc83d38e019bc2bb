"""The monitoring jobs, composed from sources, functions and operators.

One subpackage per subject: ``ingest`` (raw lines to typed tables),
``items`` (behaviour rankings and features), ``traffic`` (web-log
rankings), ``logins`` (sign-in attack detection), ``orders`` (payment
deadlines) and ``quality`` (malformed and late input).  Each subpackage keeps
beside its code the DuckDB SQL that states what its queries return; the test
suite runs both and compares.
"""
