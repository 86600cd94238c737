"""Read-only analyses for dashboards and data-quality audits."""
