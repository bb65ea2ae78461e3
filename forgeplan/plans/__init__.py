"""End-to-end jobs: forge reconciliation and documentation planning."""
