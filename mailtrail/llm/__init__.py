"""Turn web pages, documents, embeddings and chats into training data for language models.

| Module            | Purpose                                                          |
|-------------------|------------------------------------------------------------------|
| `extraction`      | Article extraction based on consensus across a host's web pages  |
| `quality`         | Model-based document quality scoring                             |
| `language`        | Language identification and proportions per document             |
| `simhash`         | Near-duplicate detection for text                                |
| `embedding_dedup` | Near-duplicate detection for embeddings                          |
| `top_k`           | Exact maximum inner product search                               |
| `chat_layouts`    | Normalization of different chat formats into turns               |
| `chat_template`   | Conversion between turns and training text with a loss mask      |
| `bpe`             | Byte-level BPE encoding and decoding                             |
| `packing`         | Sequence packing balanced by compute cost                        |
| `token_shards`    | Binary shards of training sequences                              |

The rest of the library doesn't depend on this package.
"""
