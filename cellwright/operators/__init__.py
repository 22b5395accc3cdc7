"""DataFrame to DataFrame operators; each works on batch tables and on micro-batches alike."""
