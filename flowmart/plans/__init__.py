"""Warehouse plans: cleaning, dimensional build, reports and audits."""
