"""Reports and audits over transactions and their source logs."""
