"""Market reports on the catalog: tags, publishers, prices and competition."""
