"""Incremental table updates that apply late-arriving rows and corrections without full rebuilds."""
