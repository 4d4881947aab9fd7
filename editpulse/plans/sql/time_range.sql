SELECT doc_id, dt, "count", domainCount, bytesChangedCount, changeCountByHumans, changeCountByBots FROM metric_docs
