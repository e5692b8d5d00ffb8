"""DataFrame -> DataFrame operators over forecast cells and generation readings."""
