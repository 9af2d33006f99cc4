"""DataFrame operators: typed reads, normalisation, pricing, results, exports, migration."""
