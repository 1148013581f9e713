"""``DataFrame -> DataFrame`` operators. They read no files and write none."""
