"""DataFrame -> DataFrame operators over raw and clean invoice lines."""
