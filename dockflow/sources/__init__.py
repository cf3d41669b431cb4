"""Reading stored tables and decoding landed JSON documents."""
