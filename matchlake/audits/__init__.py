"""Data-quality and request-log audits that explain what a load will do or has done."""
